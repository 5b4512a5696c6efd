"""Jobs that keep a warehouse up to date: the daily full refresh and the periodic incremental sync."""

import hashlib
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from cuadre.frames import literal_table
from cuadre.model.children import CHILD_TABLES, TAX_TABLES
from cuadre.model.entities import CLEANED_TABLES
from cuadre.model.relations import LOOKUP_RELATIONS, PRIMARY_KEYS, RELATIONS
from cuadre.operators.integrity import group_by_child_table, build_repair_report
from cuadre.operators.silver import select_silver_keyed_tables
from cuadre.operators.sync import FULL, INCREMENTAL
from cuadre.plans import build, load
from cuadre.session import run_concurrently
from cuadre.sources.folders import Folder
from cuadre.sources.scratch import spooling
from cuadre.sources.warehouse import Warehouse

STAGES = ("bronze", "headers", "child_tables", "line_taxes", "validation")
REFRESH_REPORT = "refresh_report"
REPORT_SCHEMA = "tabla string, row_count bigint, nulled_keys bigint"

log = logging.getLogger(__name__)


def refresh(
    warehouse: Warehouse,
    responses_df: DataFrame,
    mode: str = FULL,
    run_key: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run a refresh in ``full`` or ``incremental`` mode (case-insensitive) and return its report.

    An incremental run only syncs bronze; silver is updated by the next full run. Both modes raise
    ``LoadFailedError`` if over half of the entities fail to load.
    """
    if mode.lower() == INCREMENTAL:
        return load.incremental_sync(warehouse, responses_df).require_success()
    if mode.lower() != FULL:
        raise ValueError(f"mode must be {FULL!r} or {INCREMENTAL!r}, not {mode!r}")
    run_stages(warehouse, responses_df, run_key or uuid.uuid4().hex, strict)
    return warehouse.control[REFRESH_REPORT].orderBy("tabla")


def run_stages(
    warehouse: Warehouse,
    responses_df: DataFrame,
    run_key: str,
    strict: bool = False,
    until: str = STAGES[-1],
) -> list[str]:
    """Run the pending full refresh stages for ``run_key``, up to and including ``until``, and return their names.

    Each completed stage writes a marker to the warehouse, so an interrupted run resumes when it is
    restarted with the same key. Markers record the bronze version they were built from: if a sync has
    changed bronze since then, silver is rebuilt to avoid mixing versions.
    A failed stage raises, and later stages do not run. The new silver tables become visible to readers
    all at once, and only after validation.
    """
    markers = Folder(warehouse.spark, f"{warehouse.path}/runs/{run_key}")
    requested_stages = STAGES[: STAGES.index(until) + 1]
    executed_stages = []
    decoded = {}

    def run_stage(
        stage: str, source_version: str, stage_fn: Callable[[], object]
    ) -> None:
        marker = f"{stage}-from-{source_version}"
        if stage in requested_stages and not markers.has(marker):
            log.info("Run %s: starting stage %s", run_key, stage)
            stage_fn()
            markers.touch(marker)
            executed_stages.append(stage)

    run_stage(
        "bronze",
        "pages",
        lambda: load.backfill(warehouse, responses_df).require_success(),
    )
    draft_name = get_draft_name(warehouse, run_key)
    draft = warehouse.draft(draft_name)
    child_tables, tax_tables = (
        [table.name for table in tables] for tables in (CHILD_TABLES, TAX_TABLES)
    )

    def build_headers() -> None:
        if strict:
            build.validate_line_parsing(draft.bronze)
        # Null orphaned foreign keys during the build to avoid writing the nine largest tables twice.
        build.write_silver(draft, CLEANED_TABLES, LOOKUP_RELATIONS)

    def build_child_tables() -> None:
        if "line_taxes" in requested_stages:
            decoded.update(
                build.decode_lines(draft.bronze, child_tables + tax_tables, spool)
            )
        build.write_silver(draft, child_tables, decoded=decoded)

    run_stage("headers", draft_name, build_headers)
    with spooling() as spool:
        run_stage("child_tables", draft_name, build_child_tables)
        run_stage(
            "line_taxes",
            draft_name,
            lambda: build.write_silver(draft, tax_tables, decoded=decoded),
        )
    run_stage("validation", draft_name, lambda: _validate_and_publish(draft))
    return executed_stages


def get_draft_name(warehouse: Warehouse, run_key: str) -> str:
    """Return the name of a run's silver draft: a hash of the run key and the current bronze versions."""
    versions = [
        f"{table}/{version}"
        for table in CLEANED_TABLES
        for version in warehouse.bronze.versions(table)
    ]
    return hashlib.sha256(" ".join([run_key, *versions]).encode()).hexdigest()[:32]


def _validate_and_publish(warehouse: Warehouse) -> None:
    spark = warehouse.spark
    counts, nulled_counts, _ = run_concurrently(
        spark,
        lambda: build.validate_silver(warehouse.silver, PRIMARY_KEYS, RELATIONS),
        lambda: _count_nulled_keys(warehouse),
        lambda: build.publish_summary_metrics(warehouse),
    )
    report_df = literal_table(
        spark,
        [(name, counts[name], nulled_counts.get(name, 0)) for name in PRIMARY_KEYS],
        REPORT_SCHEMA,
    )
    warehouse.publish()
    warehouse.control.replace(REFRESH_REPORT, report_df)


def _count_nulled_keys(warehouse: Warehouse) -> dict[str, int]:
    unrepaired_tables = select_silver_keyed_tables(
        warehouse.bronze, group_by_child_table(LOOKUP_RELATIONS)
    )
    return dict(
        build_repair_report(unrepaired_tables, warehouse.silver, LOOKUP_RELATIONS)
        .groupBy("child")
        .sum("nulled")
        .collect()
    )
