"""Tests for approximate aggregates against exact results, and for models on held-out data."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from cuadre.learning.payment_delays import predict_days_to_pay
from cuadre.learning.quote_wins import win_probabilities
from cuadre.model.entities import DOCUMENT_TABLES
from cuadre.queries import predictions, reports
from cuadre.queries.predictions import SCORING_START_DATE
from cuadre.sources.export import Export
from tests.compare import assert_same_rows, collect_rows
from tests.exports import stored, write_export
from tests.plain.data import ReferenceData
from tests.plain.values import day, elements, group_by, month, parse_json, text


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data(request):
    return ReferenceData(request.getfixturevalue(request.param))


def test_approx_active_clients_are_within_five_percent(spark, data):
    documents = [
        row
        for row in data["cotizaciones"] + data["facturas_venta"]
        if row["cliente_id"] is not None
    ]
    rows_by_month = group_by(
        (row for row in documents if row["fecha"]), lambda row: month(row["fecha"])
    )
    result = collect_rows(reports.approx_active_clients(spark, data.path))
    assert {row[:2] for row in result} == {
        (start, len(rows)) for start, rows in rows_by_month.items()
    }
    for start, _, monthly_estimate, trailing_year_estimate in result:
        trailing_year = [
            m
            for m in rows_by_month
            if 0 <= 12 * (start.year - m.year) + start.month - m.month < 12
        ]
        for estimate, period in (
            (monthly_estimate, [start]),
            (trailing_year_estimate, trailing_year),
        ):
            exact = len({row["cliente_id"] for m in period for row in rows_by_month[m]})
            assert estimate == pytest.approx(exact, rel=0.05)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data):
    entries = [
        ((table, row["fecha"] and row["fecha"].year), amount)
        for table in DOCUMENT_TABLES
        for row in data[table]
        if (amount := row.get("monto", row.get("total"))) is not None
    ]
    groups = group_by(entries, lambda entry: entry[0])
    result = {
        row[:2]: row[2:]
        for row in collect_rows(reports.approx_amount_quantiles(spark, data.path))
    }
    assert result.keys() == groups.keys()
    for key, (document_count, min_amount, *quantiles, max_amount) in result.items():
        amounts = sorted(amount for _, amount in groups[key])
        assert (document_count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = document_count / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * document_count
                <= max_rank + tolerance
            )


def test_quote_model_ranks_won_quotes_higher(spark, large_dir):
    scored = collect_rows(predictions.quote_win_model(spark, large_dir))
    won_scores, lost_scores = (
        sorted(row[2] for row in scored if row[1] is label) for label in (True, False)
    )
    assert (
        statistics.mean(bisect_left(lost_scores, score) for score in won_scores)
        / len(lost_scores)
        > 0.74
    )


def days_to_pay(invoice):
    payments = [
        payment
        for payment in elements(parse_json(invoice["pagos_aplicados"]))
        if text(payment, "status") != "void"
    ]
    last_payment_date = max(
        filter(None, (day(text(payment, "date")) for payment in payments)), default=None
    )
    return (
        (last_payment_date - invoice["fecha"]).days
        if last_payment_date and invoice["estado"] == "closed"
        else None
    )


def test_days_to_pay_model_halves_median_baseline_error(spark, large_dir):
    train_labels = [
        days_to_pay(row)
        for row in ReferenceData(large_dir)["facturas_venta"]
        if (row["fecha"] or date.max) < SCORING_START_DATE
    ]
    median = statistics.median(days for days in train_labels if days is not None)
    scored = [
        row
        for row in collect_rows(predictions.days_to_pay_model(spark, large_dir))
        if row[1] is not None
    ]
    assert sum(abs(row[1] - row[2]) for row in scored) < 0.5 * sum(
        abs(row[1] - median) for row in scored
    )


def test_category_model_holdout_accuracy_exceeds_80_percent(spark, large_dir):
    holdout = [
        row
        for row in collect_rows(predictions.product_category_model(spark, large_dir))
        if row[1]
    ]
    assert (
        len(holdout) > 200
        and statistics.mean(row[1] == row[2] for row in holdout) > 0.8
    )


def test_every_document_in_scoring_period_gets_valid_score(spark, awkward_dir):
    def get_scoring_rows(table):
        return [
            row
            for row in ReferenceData(awkward_dir)[table]
            if (row["fecha"] or date.min) >= SCORING_START_DATE
        ]

    quotes = collect_rows(predictions.quote_win_model(spark, awkward_dir))
    labels_by_status = {"billed": True, "unbilled": False}
    expected = [
        (quote["id"], labels_by_status.get(quote["estado"]))
        for quote in get_scoring_rows("cotizaciones")
    ]
    assert_same_rows([row[:2] for row in quotes], expected)
    assert all(0 <= row[2] <= 1 for row in quotes)

    invoices = collect_rows(predictions.days_to_pay_model(spark, awkward_dir))
    assert_same_rows(
        [row[:2] for row in invoices],
        [(row["id"], days_to_pay(row)) for row in get_scoring_rows("facturas_venta")],
    )
    assert all(0 <= row[2] < math.inf for row in invoices)


@pytest.mark.parametrize(
    ("model", "table", "outcome"),
    [
        (win_probabilities, "cotizaciones", []),
        (
            predict_days_to_pay,
            "facturas_venta",
            ["pagos_aplicados", "total_pagado", "saldo"],
        ),
    ],
)
def test_scoring_has_no_target_leakage(spark, sample_dir, model, table, outcome):
    documents = Export(spark, sample_dir)[table]
    train_df = documents.where("year(fecha) < 2025")
    scoring_df = documents.where("year(fecha) >= 2025")
    masked_columns = ["estado", "datos_originales", *outcome]
    masked_df = scoring_df.withColumns(
        {
            name: F.lit(None).cast(scoring_df.schema[name].dataType)
            for name in masked_columns
        }
    )
    scores, masked_scores = (
        {row[0]: row[2] for row in collect_rows(model(train_df, df))}
        for df in (scoring_df, masked_df)
    )
    assert masked_scores == pytest.approx(scores)


def test_category_model_ignores_case_whitespace_and_holdout_labels(spark, tmp_path):
    def make_product(product_id, name, category_id):
        return stored(
            "productos",
            {"id": product_id, "name": name, "itemCategory": {"id": category_id}},
        )

    products = [
        make_product(1, "Silla", "a"),
        make_product(2, "Silla azul", "a"),
        make_product(3, "Lámpara azul", "b"),
    ]
    products += [make_product(5, "\t LÁMPARA ", "a"), make_product(10, "Mesa", "b")]
    products += [make_product(7, "Mesa", "gone"), make_product(8, " ", None)]
    categories = [stored("categorias_productos", {"id": key}) for key in "ab"]
    path = write_export(tmp_path, productos=products, categorias_productos=categories)
    assert_same_rows(
        predictions.product_category_model(spark, path),
        [("5", "a", "b"), ("10", "b", "a"), ("7", None, "a"), ("8", None, "a")],
    )


def test_models_return_defaults_without_usable_training_data(spark, tmp_path):
    document = {"id": 1, "date": "2025-02-01", "dueDate": "2025-03-01"}
    won_quote = stored(
        "cotizaciones", {"id": 2, "date": "2024-02-01", "status": "billed"}
    )
    path = write_export(
        tmp_path,
        cotizaciones=[stored("cotizaciones", document), won_quote],
        facturas_venta=[stored("facturas_venta", document)],
        productos=[stored("productos", document)],
    )
    assert_same_rows(predictions.quote_win_model(spark, path), [("1", None, 0.5)])
    assert_same_rows(predictions.days_to_pay_model(spark, path), [("1", None, 0.0)])
    assert_same_rows(
        predictions.product_category_model(spark, path), [("1", None, None)]
    )
    assert_same_rows(predictions.payment_anomalies(spark, path), [])


def test_injected_payment_anomalies_rank_first(spark, tmp_path):
    def make_payment(payment_id, contact, amount, account="1"):
        record = {
            "id": payment_id,
            "type": "in",
            "client": {"id": contact},
            "amount": amount,
            "bankAccount": {"id": account},
        }
        return stored("pagos", record)

    rng = random.Random(3)
    typical_amounts = {"small": 100, "large": 50_000, None: 2_000}
    payments = [
        make_payment(
            f"{contact}{index}", contact, round(amount * rng.uniform(0.7, 1.4), 2)
        )
        for contact, amount in typical_amounts.items()
        for index in range(600)
    ]
    # Each injected outlier amount would be normal for the other contact.
    payments += [
        make_payment("high", "small", 50_000),
        make_payment("low", "large", 100),
        make_payment("moved", "small", 100, "2"),
    ]
    payments += [
        make_payment("negated", "small", -100),
        make_payment("reversed", "large", 50_000) | {"tipo": "out"},
    ]
    ranked = predictions.payment_anomalies(
        spark, write_export(tmp_path, pagos=payments)
    ).collect()

    assert sorted(row.review_rank for row in ranked) == list(
        range(1, len(payments) + 1)
    )
    top_reasons = {row.source_id: row.reason for row in ranked if row.review_rank <= 5}
    assert top_reasons == {
        "high": "high_amount",
        "low": "low_amount",
        "moved": "rare_account",
        "negated": "rare_sign",
        "reversed": "rare_direction",
    }
    assert {
        row.source_id for row in ranked if row.unusual or row.reason
    } == top_reasons.keys()


def test_review_model_ranks_wrong_holdout_payments_higher(spark, large_dir):
    rows_by_label = group_by(
        predictions.payment_review_model(spark, large_dir).collect(),
        lambda row: row.veredicto,
    )
    correct_scores = sorted(row.error_probability for row in rows_by_label["correct"])
    auc = statistics.mean(
        bisect_left(correct_scores, row.error_probability) / len(correct_scores)
        for row in rows_by_label["wrong"]
    )
    assert rows_by_label[None] and auc > 0.8


def test_every_non_void_payment_with_amount_is_scored(unhelpful_spark, awkward_dir):
    ranked = (
        predictions.payment_anomalies(unhelpful_spark, awkward_dir)
        .orderBy("review_rank")
        .collect()
    )
    expected_ids = [
        row["id"]
        for row in ReferenceData(awkward_dir)["pagos"]
        if row["estado"] != "void" and row["monto"] is not None
    ]
    scores = [row.score for row in ranked]
    assert sorted(row.source_id for row in ranked) == sorted(expected_ids)
    assert all(map(math.isfinite, scores)) and scores == sorted(scores, reverse=True)
