"""Tests that skew-aware operators match naive implementations regardless of how hot keys are split."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cuadre.analytics.baskets import find_frequent_pairs
from cuadre.analytics.contacts import contact_clusters, find_name_matches
from cuadre.analytics.history import build_version_history
from cuadre.analytics.kits import explode_kits
from cuadre.analytics.reconciliation import duplicate_payments
from cuadre.analytics.tax import audit_fiscal_numbers
from cuadre.model.entities import ENTITIES_BY_NAME
from cuadre.operators.joins import (
    find_hot_keys,
    skew_aware_join,
    explode_tile_pairs,
    anti_join_keys,
)
from cuadre.operators.listings import get_accepted_records
from cuadre.operators.ordered import (
    BLOCK_COLUMN,
    assign_range_blocks,
    add_running_totals,
)
from cuadre.sources.export import Export
from cuadre.sources.scratch import materialize
from tests.compare import assert_same_rows, get_physical_plan
from tests.exports import make_response, stored, write_export
from tests.plain import audits, ingestion, reports
from tests.plain.data import ReferenceData


@pytest.fixture(scope="module")
def splitting_spark(spark):
    """Return a session with AQE partition coalescing disabled, so even small inputs span multiple blocks."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def export_of(splitting_spark, tmp_path):
    """Return a factory that writes synthetic records and loads them as an Export and as ReferenceData."""

    def make_export(table, records, responses=()):
        path = write_export(
            tmp_path,
            responses,
            **{table: [stored(table, record) for record in records]},
        )
        return Export(splitting_spark, path), ReferenceData(path)

    return make_export


def skewed_facts(spark):
    """Return a skewed DataFrame where a third of the rows have key 1 and a sixth have a null key."""
    key = F.expr("CASE WHEN id % 3 = 0 THEN 1 WHEN id % 6 = 1 THEN NULL ELSE id END")
    return spark.range(12_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(unhelpful_spark, how):
    facts = skewed_facts(unhelpful_spark)
    dimension = unhelpful_spark.range(8_000).selectExpr(
        "id DIV 2 AS key", "id AS detail"
    )
    assert_same_rows(
        skew_aware_join(facts, dimension, "key", how, spread_by="id"),
        facts.join(dimension, "key", how),
    )


def test_join_broadcasts_within_threshold_and_otherwise_salts_hot_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    broadcast_join, salted_join = (
        skew_aware_join(
            skewed_facts(session),
            session.range(size).toDF("key"),
            "key",
            spread_by="id",
        )
        for size in (9, 9_000)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        broadcast_join
    ) and "Broadcast" not in get_physical_plan(salted_join)
    partition_sizes = [
        row["count"]
        for row in salted_join.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.18 * sum(partition_sizes)


def test_hot_key_spans_multiple_range_blocks(splitting_spark):
    blocks = assign_range_blocks(skewed_facts(splitting_spark), "key", "id")
    assert blocks.where("key = 1").select(BLOCK_COLUMN).distinct().count() >= 3


def test_running_totals_match_window_functions(splitting_spark):
    amount = F.expr("CAST(id % 17 - 8 AS DECIMAL(10, 0))") + F.lit(
        Decimal("0.00000001")
    )
    facts = skewed_facts(splitting_spark).fillna(0).withColumn("amount", amount)
    window = Window.partitionBy("key").orderBy(F.desc("id"))
    expected = facts.select(
        "*", F.row_number().over(window), F.sum("amount").over(window)
    )
    assert_same_rows(
        add_running_totals(
            facts, ["key"], [F.desc("id")], "position", {"so_far": "amount"}
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("min_together", "tile_size"), [(3, 1), (3, 6), (2, 6), (1, 6)]
)
def test_frequent_pairs_are_exact_for_large_baskets(
    export_of, draw, min_together, tile_size
):
    sizes = [draw.choice([1, 2, 3, 5, 8, 13]) for _ in range(60)] + [40, 40, 35]
    baskets = [
        [{"id": item} for item in draw.sample(range(40), size)] for size in sizes
    ]
    export, data = export_of(
        "facturas_venta",
        [{"id": key, "items": items} for key, items in enumerate(baskets)],
    )
    assert_same_rows(
        find_frequent_pairs(export["facturas_venta"], min_together, tile_size),
        reports.products_bought_together(data, min_together),
    )


def test_two_huge_baskets_do_not_cause_pair_explosion(export_of):
    huge_basket = [{"id": item} for item in range(60_000)]
    single_item_baskets = [[{"id": item}] for item in range(0, 60_000, 20)]
    baskets = [huge_basket, huge_basket, [{"id": 5}, {"id": 6}], *single_item_baskets]
    export, _ = export_of(
        "facturas_venta",
        [{"id": key, "items": items} for key, items in enumerate(baskets)],
    )
    assert_same_rows(
        find_frequent_pairs(export["facturas_venta"]),
        [(5, 6, 3, 3, 3, len(baskets) / 3)],
    )


def test_finds_name_matches_across_tiles(export_of, draw):
    names = [
        "".join(draw.choices("añ😀", k=draw.randint(2, 4))) + " tienda"
        for _ in range(150)
    ]
    export, data = export_of(
        "contactos", [{"id": key, "name": name} for key, name in enumerate(names)]
    )
    assert_same_rows(
        find_name_matches(export["contactos"], tile_size=2),
        audits.contact_name_matches(data),
    )


def test_name_matching_does_not_broadcast_names_or_deletion_variants(export_of):
    names = [
        "colmado central",
        "Colmado  Central",
        "colmado centra",
        "colmado sentral",
        "otra tienda",
    ]
    export, data = export_of(
        "contactos", [{"id": key, "name": name} for key, name in enumerate(names)]
    )
    matches = find_name_matches(export["contactos"])
    assert "Broadcast" not in get_physical_plan(matches)
    assert_same_rows(matches, audits.contact_name_matches(data))


def test_long_contact_chain_forms_one_cluster(export_of):
    chain = [
        {
            "id": key,
            "email": f"{key // 2}@example.test",
            "mobile": f"{(key + 1) // 2:010d}",
        }
        for key in range(300)
    ]
    placeholder_contacts = [
        {"id": key, "email": "none@example.test"} for key in range(1000, 1011)
    ]
    export, data = export_of("contactos", chain + placeholder_contacts)
    expected = audits.contact_clusters(data)
    assert {size for *_, size in expected} == {1, 300}
    assert_same_rows(contact_clusters(export["contactos"]), expected)


def test_kit_explosion_handles_deep_wide_and_cyclic_graphs(export_of, draw):
    components_by_kit = {
        f"chain{level}": [f"chain{level + 1}", "screw"] for level in range(70)
    }
    components_by_kit |= {
        f"wide{level}": [f"wide{child}" for child in range(level + 1, 10)]
        for level in range(9)
    }
    components_by_kit |= {
        f"knot{node}": [f"knot{draw.randrange(200)}" for _ in range(3)]
        for node in range(200)
    }
    components_by_kit |= {
        "self": ["self"],
        "outside": ["screw", "knot0"],
        "twice": ["chain68", "chain68"],
    }
    kits = [
        {
            "id": kit,
            "subitems": [
                {"quantity": draw.choice([1, 2, None]), "item": {"id": component}}
                for component in components
            ],
        }
        for kit, components in components_by_kit.items()
    ]
    export, data = export_of("productos", kits)
    assert_same_rows(explode_kits(export["productos"]), reports.kit_explosion(data))


def test_version_history_is_correct_across_block_boundaries(export_of, draw):
    def make_page(size, null_rate):
        return [
            {
                "id": draw.choice([1, 1, 2]),
                "status": "a" if draw.random() > null_rate else None,
            }
            for _ in range(size)
        ]

    responses = [
        make_response(
            "invoices", make_page(size, draw.choice([0, 0, 0.5, 1])), run_id, 30 * index
        )
        for run_id in range(1, 5)
        for index, size in enumerate([30, 30, 30, 30, 2])
    ]
    export, data = export_of(
        "facturas_venta",
        [{"id": 1, "status": "a"}, {"id": 3}],
        responses + responses[::3],
    )
    records = get_accepted_records(export.responses)
    tracked_columns = ["estado", "total", "saldo"]
    history = build_version_history(
        export["facturas_venta"], records, ENTITIES_BY_NAME["invoices"], tracked_columns
    )
    assert_same_rows(history, ingestion.invoice_status_history(data))


def test_detects_fiscal_number_gaps_across_range_boundaries(export_of, draw):
    numbers = [
        f"{draw.choice(['B01', 'B02'])}{draw.randrange(200):08d}" for _ in range(120)
    ] + ["none"]
    invoices = [
        {"id": key, "numberTemplate": {"fullNumber": number}}
        for key, number in enumerate(numbers)
    ]
    export, data = export_of("facturas_venta", invoices)
    assert_same_rows(
        audit_fiscal_numbers(export["facturas_venta"], span=5),
        audits.fiscal_number_audit(data),
    )


def test_detects_duplicate_payments_for_high_volume_contact(export_of, draw):
    days = [date(2025, 1, 1) + timedelta(draw.randrange(200)) for _ in range(100)]
    payments = [
        {
            "id": key,
            "client": {"id": 1},
            "type": "in",
            "amount": 5,
            "date": day.isoformat(),
        }
        for key, day in enumerate(days)
    ]
    export, data = export_of("pagos", payments)
    assert_same_rows(
        duplicate_payments(export["pagos"]), audits.duplicate_payments(data)
    )


def test_all_hot_keys_are_split_regardless_of_key_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "100")
    salt_counts = find_hot_keys(
        session.range(48_000).selectExpr("id % 300 AS key"), ["key"]
    )
    assert list(salt_counts.values()) == [6] * 300


def test_tile_pairs_for_one_group_are_distributed_across_partitions(spark):
    pairs = explode_tile_pairs(
        spark.range(1).selectExpr("'hot' AS name", "99 AS last"),
        ["name"],
        "last",
        "last",
    )
    partition_sizes = [
        row["count"] for row in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 2_500


@pytest.mark.parametrize("replaced", [0, 3, 97, 100])
def test_anti_join_compares_ids_without_raw_payloads(unhelpful_spark, replaced):
    def materialize_spy(df):
        assert "datos_originales" not in get_physical_plan(df)
        return materialize(df)

    table = materialize(
        unhelpful_spark.range(100).selectExpr("id", "string(id) AS datos_originales")
    )
    unmatched_df = anti_join_keys(
        table, unhelpful_spark.range(-5, replaced), materialize_spy
    )
    assert_same_rows(unmatched_df, [(key, str(key)) for key in range(replaced, 100)])
