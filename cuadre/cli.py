"""Keep an accounting warehouse current from landed API responses, and report on it."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.analytics import audits, summaries
from cuadre.errors import CuadreError
from cuadre.frames import row_counts
from cuadre.model.entities import ENTITIES_BY_TABLE, Field, FieldType
from cuadre.operators.sync import FULL, INCREMENTAL
from cuadre.plans import build
from cuadre.plans.changes import merge_landed
from cuadre.plans.gate import publish_listings
from cuadre.plans.load import add_fields, quarantine
from cuadre.plans.refresh import refresh
from cuadre.queries.catalog import QUERIES
from cuadre.session import build_session
from cuadre.sources.export import Export
from cuadre.sources.landing import read_responses, stream_responses
from cuadre.sources.warehouse import Warehouse
from cuadre.streaming import drain, monitors, tables

MAX_DISPLAY_ROWS = 50

STEPS = {
    "headers": build.rebuild_headers,
    "child-tables": lambda warehouse: summaries.summarize_child_tables(
        build.rebuild_child_tables(warehouse)
    ),
    "line-taxes": lambda warehouse: row_counts(build.rebuild_line_taxes(warehouse)),
    "audit-keys": lambda warehouse: audits.orphan_audit(warehouse.bronze),
    "repair-keys": lambda warehouse: build.repair_relations(
        warehouse.silver, warehouse.silver
    ),
    "sales-facts": build.publish_sales_facts,
}
STREAMS = {
    "bronze": tables.sync_bronze,
    "invoice-lines": tables.sync_invoice_lines,
    "quote-status": monitors.track_quote_status,
    "listings": monitors.track_listings,
    "orphans": monitors.watch_orphans,
}

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code: 0 on success, 1 on a data error."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cuadre").setLevel(logging.INFO)
    try:
        options.run(options)
    except CuadreError as exc:
        log.error("%s", exc)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    warehouse_parser.add_argument(
        "--export", help="folder of existing bronze tables to start from"
    )
    landing_parser = argparse.ArgumentParser(add_help=False, parents=[warehouse_parser])
    landing_parser.add_argument(
        "--landing", required=True, help="folder of landed responses"
    )
    batch_parser = argparse.ArgumentParser(add_help=False, parents=[landing_parser])
    batch_parser.add_argument(
        "--from-run", type=int, help="ignore responses with a lower run_id"
    )

    parser = argparse.ArgumentParser(prog="cuadre", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    command = commands.add_parser(
        "refresh", parents=[batch_parser], help="load bronze and rebuild silver"
    )
    command.add_argument(
        "--mode", type=str.lower, choices=(FULL, INCREMENTAL), default=FULL
    )
    command.add_argument(
        "--run-key", help="name of this full run; give it again to resume after a stop"
    )
    command.add_argument(
        "--strict", action="store_true", help="fail on unreadable lines"
    )
    command.set_defaults(run=_refresh)

    command = commands.add_parser(
        "merge",
        parents=[batch_parser],
        help="apply changes to bronze and silver in place",
    )
    command.set_defaults(
        run=lambda options: _show(
            merge_landed(*_load_landed_responses(options))
            .groupBy("tabla", "change")
            .count()
        )
    )

    command = commands.add_parser(
        "quarantine",
        parents=[batch_parser],
        help="set aside what a load does not accept",
    )
    command.set_defaults(
        run=lambda options: _show(
            quarantine(*_load_landed_responses(options))
            .groupBy("entity", "reason")
            .count()
        )
    )

    command = commands.add_parser(
        "publish",
        parents=[batch_parser],
        help="publish the newest listings whose keys hold",
    )
    command.set_defaults(run=_publish)

    command = commands.add_parser(
        "add-columns",
        parents=[warehouse_parser],
        help="map further fields of a bronze table",
    )
    command.add_argument("table", choices=ENTITIES_BY_TABLE, metavar="table")
    command.add_argument(
        "fields",
        nargs="+",
        type=_parse_field,
        metavar="column=path[:kind]",
        help=", ".join(FieldType),
    )
    command.set_defaults(
        run=lambda options: add_fields(
            _open_warehouse(options).bronze, options.table, options.fields
        )
    )

    command = commands.add_parser(
        "step", parents=[warehouse_parser], help="run one step from bronze to silver"
    )
    command.add_argument("name", choices=STEPS)
    command.set_defaults(
        run=lambda options: _show(STEPS[options.name](_open_warehouse(options)))
    )

    command = commands.add_parser(
        "stream", parents=[landing_parser], help="process newly landed responses"
    )
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--every",
        help="keep running with a batch at this interval, such as '5 minutes'",
    )
    command.add_argument(
        "--files-per-batch", type=int, help="most landed files in one batch"
    )
    command.set_defaults(run=_stream)

    command = commands.add_parser("query", help="run a ready-made query")
    command.add_argument("name", choices=QUERIES, metavar="name")
    command.add_argument(
        "--data", required=True, help="folder of an export or a warehouse"
    )
    command.add_argument("--output", help="new folder for the whole result as Parquet")
    command.set_defaults(run=_query)

    commands.add_parser("queries", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser


def _parse_field(spelling: str) -> Field:
    column, source = spelling.split("=")
    path, _, field_type = source.partition(":")
    return Field(column, path, FieldType(field_type or FieldType.TEXT))


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    spark = build_session()
    return Warehouse.open(
        spark,
        options.warehouse,
        Export(spark, options.export) if options.export else None,
    )


def _show(report: DataFrame) -> None:
    report.show(MAX_DISPLAY_ROWS, truncate=60)


def _load_landed_responses(options: argparse.Namespace) -> tuple[Warehouse, DataFrame]:
    warehouse = _open_warehouse(options)
    responses = read_responses(warehouse.spark, options.landing)
    if options.from_run is not None:
        responses = responses.where(F.col("run_id") >= options.from_run)
    return warehouse, responses


def _refresh(options: argparse.Namespace) -> None:
    _show(
        refresh(
            *_load_landed_responses(options),
            options.mode,
            options.run_key,
            options.strict,
        )
    )


def _publish(options: argparse.Namespace) -> None:
    result = publish_listings(*_load_landed_responses(options))
    _show(result.report)
    result.require_success()


def _stream(options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(options)
    responses = stream_responses(
        warehouse.spark, options.landing, options.files_per_batch
    )
    writer = STREAMS[options.name](warehouse, responses)
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        drain(writer)


def _query(options: argparse.Namespace) -> None:
    result = QUERIES[options.name](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _list_queries(_options: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
