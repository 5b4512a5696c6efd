"""Tests for the full refresh: stopping, resuming and failure handling."""

import pytest

from cuadre.errors import IntegrityError, LoadFailedError, MalformedLinesError
from cuadre.model.entities import ENTITIES
from cuadre.model.relations import PRIMARY_KEYS, RELATIONS
from cuadre.plans import build, gate
from cuadre.plans.refresh import get_draft_name, refresh, run_stages
from cuadre.queries import maintenance
from cuadre.session import run_concurrently
from cuadre.sources.export import Export
from cuadre.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, collect_table_contents
from tests.exports import make_response, stored, write_export


def test_resumed_run_matches_uninterrupted_run(spark, awkward_dir, tmp_path):
    def open_inputs(name):
        export = Export(spark, awkward_dir)
        return Warehouse.open(spark, str(tmp_path / name), export), export.responses

    def stop_and_resume():
        assert run_stages(*open_inputs("resumed"), "day", until="child_tables") == [
            "bronze",
            "headers",
            "child_tables",
        ]
        interrupted, _ = open_inputs("resumed")
        assert (
            len(interrupted.draft(get_draft_name(interrupted, "day")).silver) == 28
            and not interrupted.silver
        )
        assert run_stages(*open_inputs("resumed"), "day") == [
            "line_taxes",
            "validation",
        ]
        assert run_stages(*open_inputs("resumed"), "day") == []

    run_concurrently(
        spark, stop_and_resume, lambda: refresh(*open_inputs("unbroken"), "FULL")
    )
    resumed = open_inputs("resumed")[0]
    uninterrupted = open_inputs("unbroken")[0]
    assert set(uninterrupted.silver) == set(PRIMARY_KEYS)
    assert collect_table_contents(resumed.silver) == collect_table_contents(
        uninterrupted.silver
    )
    assert set(uninterrupted.reports) == {
        "contact_profile",
        "payments_by_type",
        "quotes_by_status",
    }


def test_resume_rebuilds_silver_if_bronze_changed(open_warehouse):
    update = make_response(
        "invoices", [{"id": 1, "items": [{}, {"tax": [{}]}]}], mode="incremental"
    )
    responses, warehouse = open_warehouse(
        [update], facturas_venta=[stored("facturas_venta", {"id": 1, "items": [{}]})]
    )
    run_stages(warehouse, responses, "day", until="child_tables")
    draft = warehouse.draft(get_draft_name(warehouse, "day"))

    refresh(warehouse, responses, "Incremental")
    assert draft.silver["facturas_venta_items"].count() == 1

    assert run_stages(warehouse, responses, "day") == [
        "headers",
        "child_tables",
        "line_taxes",
        "validation",
    ]
    assert warehouse.silver["facturas_venta_items"].count() == 2


def test_refresh_rejects_unknown_mode(open_warehouse):
    responses, warehouse = open_warehouse()
    with pytest.raises(ValueError, match="weekly"):
        refresh(warehouse, responses, "weekly")


def test_failed_load_aborts_run_before_silver(spark, open_warehouse, tmp_path):
    failed_responses = [
        make_response(entity.name, None, status=503) for entity in ENTITIES
    ]
    responses, warehouse = open_warehouse(failed_responses)
    path = write_export(tmp_path / "outage", failed_responses)

    def run_failing_refresh():
        with pytest.raises(LoadFailedError):
            refresh(warehouse, responses)
        return list(warehouse.silver)

    assert run_concurrently(
        spark,
        run_failing_refresh,
        lambda: maintenance.full_refresh(spark, path).collect(),
        lambda: maintenance.full_refresh_resume(spark, path).collect(),
    ) == [[], [], []]


@pytest.mark.parametrize("items", [{"0": {}}, [{"price": "N/D"}]])
def test_strict_build_rejects_malformed_lines_before_writing(open_warehouse, items):
    _, warehouse = open_warehouse(
        cotizaciones=[stored("cotizaciones", {"id": 7, "items": items})]
    )
    with pytest.raises(MalformedLinesError, match="cotizaciones '7'"):
        build.rebuild_child_tables(warehouse, strict=True)
    assert not list(warehouse.silver)


def test_line_tax_rebuild_runs_standalone_and_detects_orphans(open_warehouse):
    quote = {"id": 1, "items": [{"tax": [{}, {}]}, {"tax": []}, {"tax": [None]}]}
    _, warehouse = open_warehouse(cotizaciones=[stored("cotizaciones", quote)])
    for _ in range(2):
        taxes = build.rebuild_line_taxes(warehouse)["cotizaciones_items_impuestos"]
        assert_same_rows(
            taxes.select("item_linea", "impuesto_linea"), [(1, 1), (1, 2), (3, 1)]
        )

    warehouse.silver.replace(
        "cotizaciones_items", warehouse.silver["cotizaciones_items"].where("linea < 3")
    )
    with pytest.raises(
        IntegrityError, match=r"cotizaciones_items_impuestos\S* \(1 rows\)"
    ):
        build.rebuild_line_taxes(warehouse)


def test_stages_run_standalone_after_sync_and_failed_builds_publish_nothing(
    spark, open_warehouse
):
    def make_quote(quote_id, client_id, *taxes_per_line):
        return {
            "id": quote_id,
            "client": {"id": client_id},
            "items": [{"tax": [{}] * count} for count in taxes_per_line],
        }

    def run_incremental_sync(run_id):
        refresh(warehouse, responses.where(f"run_id = {run_id}"), "incremental")

    def get_published_versions():
        reader = Warehouse.open(spark, warehouse.path)
        return [
            {name: layer.versions(name) for name in layer}
            for layer in (reader.silver, reader.reports)
        ]

    sync_responses = [
        make_response("estimates", [make_quote(3, "new", 1)], 1, mode="incremental"),
        make_response("contacts", [{"id": "new"}], 1, mode="incremental"),
        make_response("estimates", [make_quote(1, "old", 1)], 2, mode="incremental"),
    ]
    quotes = [
        stored("cotizaciones", record)
        for record in (make_quote(1, "old", 0, 2), make_quote(2, "gone"))
    ]
    responses, warehouse = open_warehouse(
        sync_responses,
        cotizaciones=quotes,
        contactos=[stored("contactos", {"id": "old"})],
        facturas_venta=[stored("facturas_venta", {"id": 1})],
    )
    refresh(warehouse, responses)
    run_incremental_sync(1)
    assert (
        build.rebuild_line_taxes(warehouse)["cotizaciones_items_impuestos"].count() == 3
    )
    run_incremental_sync(2)
    build.rebuild_child_tables(warehouse)

    build.validate_silver(warehouse.silver, PRIMARY_KEYS, RELATIONS)
    clients = warehouse.silver["cotizaciones"].select("source_id", "cliente_source_id")
    assert_same_rows(clients, [("1", "old"), ("2", None), ("3", "new")])
    taxes = warehouse.silver["cotizaciones_items_impuestos"].select(
        "cotizacion_source_id", "item_linea"
    )
    assert_same_rows(taxes, [("1", 1), ("3", 1)])

    last_good_versions = get_published_versions()
    quotes = warehouse.bronze["cotizaciones"]
    warehouse.bronze.replace("cotizaciones", quotes.union(quotes))
    for job in (
        build.rebuild_headers,
        build.rebuild_child_tables,
        lambda target: refresh(target, responses),
    ):
        with pytest.raises(
            IntegrityError, match="repeated primary keys in cotizaciones"
        ):
            job(warehouse)
        assert get_published_versions() == last_good_versions


def test_header_rebuild_publishes_reports(open_warehouse):
    _, warehouse = open_warehouse(
        contactos=[stored("contactos", {"id": 1})],
        cotizaciones=[stored("cotizaciones", {"id": 1, "status": "open", "total": 5})],
        pagos=[stored("pagos", {"id": 1, "type": "in", "amount": 7})],
    )
    build.rebuild_headers(warehouse)
    reports = warehouse.reports
    assert set(reports) == {
        "contact_profile",
        "payments_by_type",
        "quotes_by_status",
        "row_counts",
    }
    assert_same_rows(
        reports["quotes_by_status"].select("estado", "amount"), [("open", 5), (None, 5)]
    )
    assert_same_rows(
        reports["payments_by_type"].select("tipo", "amount"), [("in", 7), (None, 7)]
    )


def test_sales_facts_are_partitioned_by_month(open_warehouse, tmp_path):
    days = ["2025-01-31", "2025-02-01", None]
    invoices = [
        stored("facturas_venta", {"id": key, "date": day, "items": [{}]})
        for key, day in enumerate(days)
    ]
    build.publish_sales_facts(open_warehouse(facturas_venta=invoices)[1])
    partitions = {
        path.name
        for path in tmp_path.glob("warehouse/reports/invoice_line_facts/*/month=*")
    }
    assert partitions == {"month=2025-01", "month=2025-02", "month=undated"}


def test_quality_gate_rejects_invalid_table_and_its_children_but_publishes_others(
    spark, open_warehouse
):
    listings = [
        make_response("estimates", [{"id": 1, "items": [{}]}, {"id": 1}]),
        make_response("contacts", [{"id": 1}, {"id": 1}], run_id=1),
        *[make_response("contacts", [{"id": 2}], run_id=2)] * 2,
    ]
    responses, warehouse = open_warehouse(
        listings, cotizaciones=[stored("cotizaciones", {"id": 1, "items": [{}] * 3})]
    )
    build.write_silver(warehouse, ["cotizaciones", "cotizaciones_items"])
    result = gate.publish_listings(warehouse, responses)
    assert_same_rows(
        result.report.where("candidate_rows > 0"),
        [
            ("cotizaciones", 2, 2, "rejected", 1),
            ("cotizaciones_items", 1, 0, "rejected", 3),
            ("contactos", 1, 0, "published", 1),
        ],
    )
    assert not any(map(warehouse.bronze.versions, warehouse.bronze))
    with pytest.raises(IntegrityError, match="cotizaciones"):
        result.require_success()
