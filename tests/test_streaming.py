"""Tests for streaming jobs: late-arriving pages, restarts and replayed micro-batches."""

from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cuadre.sources.export import Export
from cuadre.sources.landing import land_responses, stream_responses
from cuadre.sources.warehouse import Layer
from cuadre.streaming import drain, monitors, tables
from tests.compare import assert_same_rows
from tests.exports import fetched_at, make_response, stored, write_export


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that lands responses, drains a job from its checkpoint and verifies scratch cleanup."""
    landing_dir = str(tmp_path / "landing")
    delivery_ids = count()
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def land_and_process(job, warehouse, *responses):
        export_dir = write_export(tmp_path / f"delivery{next(delivery_ids)}", responses)
        land_responses(Export(spark, export_dir).responses, landing_dir)
        initial_scratch_paths = set(scratch_dir.iterdir())
        drain(job(warehouse, stream_responses(spark, landing_dir)))
        assert set(scratch_dir.iterdir()) == initial_scratch_paths

    return land_and_process


def test_late_and_duplicate_pages_leave_bronze_unchanged(open_warehouse, deliver):
    _, warehouse = open_warehouse(
        pagos=[stored("pagos", {"id": key, "status": "stored"}) for key in (1, 2)]
    )
    newer_page = make_response(
        "payments", [{"id": 1, "status": "newer", "date": "soon"}], run_id=2
    )
    # Synthetic error page.
    malformed_page = make_response("payments", "502 Bad Gateway", run_id=3)
    deliver(tables.sync_bronze, warehouse, newer_page, malformed_page)
    initial_versions = warehouse.bronze.versions("pagos")

    deliver(
        tables.sync_bronze,
        warehouse,
        newer_page,
        malformed_page,
        make_response("payments", [{"id": 1, "status": "older"}]),
    )
    assert warehouse.bronze.versions("pagos") == initial_versions
    payments = warehouse.bronze["pagos"].select("id", "estado", "fecha")
    assert_same_rows(payments, [("1", "newer", None), ("2", "stored", None)])
    assert_same_rows(
        warehouse.control[tables.UNREADABLE_PAGES].select("body"),
        [("502 Bad Gateway",)],
    )


def test_deleted_invoice_lines_are_not_restored_after_restart_and_late_page(
    open_warehouse, deliver, monkeypatch
):
    def make_invoice(invoice_id, num_lines):
        return {"id": invoice_id, "items": [{"id": 9}] * num_lines}

    def raise_storage_error(*_):
        raise OSError("lost the store")

    _, warehouse = open_warehouse(
        facturas_venta=[
            stored("facturas_venta", make_invoice(key, 2)) for key in (1, 2, 3)
        ]
    )
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="lost the store"
    ):
        patcher.setattr(Layer, "merge", raise_storage_error)
        deliver(
            tables.sync_invoice_lines,
            warehouse,
            make_response(
                "invoices", [make_invoice(1, 1), make_invoice(2, 0)], run_id=2
            ),
        )
    deliver(
        tables.sync_invoice_lines,
        warehouse,
        make_response("invoices", [make_invoice(1, 5), make_invoice(2, 5)], run_id=1),
    )

    lines = warehouse.silver[tables.LIVE_INVOICE_LINES]
    assert_same_rows(
        lines.select("factura_source_id", "linea"), [("1", 1), ("3", 1), ("3", 2)]
    )


def test_quote_report_reflects_latest_status(open_warehouse, deliver):
    def make_quote(quote_id, status, total):
        return {"id": quote_id, "status": status, "total": total}

    _, warehouse = open_warehouse(
        cotizaciones=[stored("cotizaciones", make_quote(1, "open", 10))]
    )
    steps = [
        (2, [make_quote(2, "open", "5")], [("open", 2, Decimal(15))]),
        (
            3,
            [make_quote(1, "billed", 12), make_quote(2, None, None)],
            [("billed", 1, Decimal(12)), (None, 1, Decimal(0))],
        ),
        (
            1,
            [make_quote(1, "open", 99)],
            [("billed", 1, Decimal(12)), (None, 1, Decimal(0))],
        ),
    ]
    for run_id, quotes, expected_rows in steps:
        deliver(
            monitors.track_quote_status,
            warehouse,
            make_response("estimates", quotes, run_id),
        )
        assert_same_rows(
            warehouse.reports[monitors.LIVE_QUOTES_BY_STATUS], expected_rows
        )


def test_quote_report_is_idempotent_on_batch_replay(
    open_warehouse, deliver, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("lost the store")

    _, warehouse = open_warehouse(
        cotizaciones=[stored("cotizaciones", {"id": 1, "status": "open", "total": 10})]
    )
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="lost the store"
    ):
        patcher.setattr(Layer, "patch", raise_storage_error)
        deliver(
            monitors.track_quote_status,
            warehouse,
            make_response("estimates", [{"id": 1, "status": "won", "total": 3}]),
        )
    deliver(
        monitors.track_quote_status,
        warehouse,
        make_response("estimates", [{"id": 2, "status": "won", "total": 4}], 2),
    )
    assert_same_rows(
        warehouse.reports[monitors.LIVE_QUOTES_BY_STATUS], [("won", 2, Decimal(7))]
    )


def test_reads_ledger_only_for_out_of_order_runs(open_warehouse, monkeypatch):
    def track_read(layer, table):
        tables_read.append(table)
        return original_getitem(layer, table)

    def capture_applied_ids(records):
        assert not any("ledger" in file for file in records.inputFiles())
        applied_ids.append(sorted(row.id for row in records.select("id").collect()))

    responses, warehouse = open_warehouse(
        [make_response("items", [{"id": 0}, {"id": run}], run) for run in (1, 2, 3)]
    )
    tables_read = []
    applied_ids = []
    original_getitem = Layer.__getitem__
    monkeypatch.setattr(Layer, "__getitem__", track_read)
    for run_id, expected_reads in ((1, 0), (3, 0), (2, 1)):
        tables.apply_newer_records(
            warehouse.control,
            "ledger",
            responses.where(f"run_id = {run_id}"),
            capture_applied_ids,
        )
        assert tables_read.count("ledger") == expected_reads
    assert applied_ids == [["0", "1"], ["0", "3"], ["2"]]


def test_listing_completes_only_after_all_pages_arrive(open_warehouse, deliver):
    _, warehouse = open_warehouse()
    steps = [
        (make_response("items", None, offset=60, status=503), (60, 2, "failed")),
        (make_response("items", [{}], offset=30), (30, 1, "waiting")),
        (make_response("items", [{}] * 30), (30, 0, "complete")),
    ]
    for page, expected_row in steps:
        deliver(monitors.track_listings, warehouse, page)
        progress = warehouse.reports[monitors.LISTING_PROGRESS]
        assert_same_rows(
            progress.select("end_offset", "missing_pages", "state"), [expected_row]
        )


def test_orphans_are_resolved_regardless_of_arrival_order(open_warehouse, deliver):
    def make_payments_page(run_id, **client_ids):
        return make_response(
            "payments",
            [
                {"id": key, "client": {"id": client_id}}
                for key, client_id in client_ids.items()
            ],
            run_id,
        )

    def read_orphan_report():
        return warehouse.reports[monitors.ORPHAN_WATCH].select(
            "id", "contact_at", "state"
        )

    _, warehouse = open_warehouse(contactos=[stored("contactos", {"id": 1})])
    deliver(
        monitors.watch_orphans,
        warehouse,
        make_payments_page(1, a=1, b=7, c=8),
        make_response("contacts", [{"id": 9}], 1),
    )
    assert_same_rows(
        read_orphan_report(), [("b", None, "orphan"), ("c", None, "orphan")]
    )

    deliver(
        monitors.watch_orphans,
        warehouse,
        make_payments_page(2, c=1, d=9),
        make_response("contacts", [{"id": 7}, {"id": 8}], 2),
    )
    assert_same_rows(
        read_orphan_report(),
        [("b", fetched_at(2), "resolved"), ("d", fetched_at(1), "resolved")],
    )


def test_stream_started_on_empty_directory_processes_new_files(
    spark, open_warehouse, tmp_path
):
    responses, warehouse = open_warehouse(
        [make_response("items", []), make_response("bills", [{}] * 30)]
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = monitors.track_listings(
        warehouse, stream_responses(spark, str(landing_dir), files_per_batch=1)
    ).start()
    try:
        land_responses(responses, str(landing_dir))
        query.processAllAvailable()
    finally:
        query.stop()
    progress = warehouse.reports[monitors.LISTING_PROGRESS]
    assert_same_rows(
        progress.select("entity", "state"),
        [("items", "complete"), ("bills", "waiting")],
    )
    assert len(warehouse.reports.versions(monitors.LISTING_PROGRESS)) == 3
