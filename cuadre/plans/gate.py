"""Quality gate that publishes each silver table family only if it passes primary key validation.

A *family* is a cleaned root table with its child and line-tax tables. Unlike a refresh, which publishes all of
silver or nothing, the gate publishes the valid families while rejected families keep their last valid tables.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.errors import IntegrityError
from cuadre.frames import Tables, literal_table, row_counts, upsert
from cuadre.model.children import get_descendant_tables
from cuadre.model.entities import ENTITIES_BY_TABLE, CLEANED_TABLES
from cuadre.operators.bronze import bronze_rows
from cuadre.operators.integrity import build_primary_key_report
from cuadre.operators.listings import get_accepted_records
from cuadre.operators.pages import LISTING_KEY, deduplicate_pages, select_pages
from cuadre.operators.sync import FULL
from cuadre.plans.build import get_bronze_version, build_silver_table
from cuadre.session import map_concurrently
from cuadre.sources.scratch import spooled
from cuadre.sources.warehouse import Warehouse

GATE_REPORT = "gate_report"
_REPORT_SCHEMA = "tabla string, candidate_rows bigint, key_violations bigint, status string, visible_rows bigint"
_FAMILY_BY_TABLE = {
    name: root
    for root in CLEANED_TABLES
    for name in (root, *(child.name for child in get_descendant_tables(root)))
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GateResult:
    """Quality gate result: a report with one row per silver table, and the rejected families."""

    report: DataFrame
    rejected: tuple[str, ...]

    @property
    def summary(self) -> str:
        return f"The build failed for {', '.join(self.rejected)}: primary keys repeat, so the old tables stay"

    def require_success(self) -> DataFrame:
        """Return the report, or raise ``IntegrityError`` if any family was rejected."""
        if self.rejected:
            raise IntegrityError(self.summary)
        return self.report


def publish_families(
    warehouse: Warehouse, bronze_overrides: Tables | None = None
) -> GateResult:
    """Build all 33 tables as drafts and publish the families that have no primary key violations.

    ``bronze_overrides`` supplies DataFrames to use in place of specific bronze tables. Lookups are not repaired.
    """
    spark, bronze_overrides = warehouse.spark, bronze_overrides or {}
    inputs = {
        root: (
            bronze_overrides[root]
            if root in bronze_overrides
            else warehouse.bronze[root]
        )
        for root in CLEANED_TABLES
    }
    drafts = {root: warehouse.draft().silver for root in CLEANED_TABLES}

    def write_draft(name: str) -> DataFrame:
        root = _FAMILY_BY_TABLE[name]
        source_version = (
            "landed pages"
            if root in bronze_overrides
            else get_bronze_version(warehouse.bronze, root)
        )
        return drafts[root].replace(
            name, build_silver_table(inputs, name), note=source_version
        )

    pk_checks = build_primary_key_report(
        map_concurrently(spark, write_draft, _FAMILY_BY_TABLE)
    ).collect()
    rejected = tuple(
        sorted(
            {
                _FAMILY_BY_TABLE[check.tabla]
                for check in pk_checks
                if check.key_violations
            }
        )
    )
    for root in drafts.keys() - rejected:
        drafts[root].publish()

    silver = Warehouse.open(spark, warehouse.path).silver
    published_tables = map_concurrently(
        spark, silver.__getitem__, [name for name in _FAMILY_BY_TABLE if name in silver]
    )
    published_counts = (
        dict(row_counts(published_tables).collect()) if published_tables else {}
    )
    report_rows = [
        (
            *check,
            "rejected" if _FAMILY_BY_TABLE[check.tabla] in rejected else "published",
            published_counts.get(check.tabla, 0),
        )
        for check in pk_checks
    ]
    result = GateResult(
        warehouse.control.replace(
            GATE_REPORT, literal_table(spark, report_rows, _REPORT_SCHEMA)
        ),
        rejected,
    )
    if rejected:
        log.error("%s", result.summary)
    return result


def publish_listings(warehouse: Warehouse, responses_df: DataFrame) -> GateResult:
    """Run ``publish_families`` on each entity's latest full listing, without loading it into bronze.

    Accepted records override stored rows with the same id. They are not deduplicated, so a listing that
    contains duplicate ids fails the gate. A failed or missing listing contributes no records.
    """
    bronze = warehouse.bronze
    pages_df = select_pages(
        responses_df, [ENTITIES_BY_TABLE[root] for root in CLEANED_TABLES], FULL
    )
    latest_runs_df = pages_df.groupBy("entity").agg(F.max("run_id").alias("run_id"))
    pages_df = deduplicate_pages(
        pages_df.join(F.broadcast(latest_runs_df), LISTING_KEY, "left_semi")
    )
    with spooled(
        get_accepted_records(pages_df).select("entity", "id", "fetched_at", "record"),
        ["entity"],
    ) as records_df:
        listed_entities = {
            row.entity for row in records_df.select("entity").distinct().collect()
        }

        def build_override(root: str) -> DataFrame:
            entity_records_df = records_df.where(
                F.col("entity") == ENTITIES_BY_TABLE[root].name
            )
            return upsert(
                bronze[root],
                bronze_rows(entity_records_df, bronze.entity(root)),
                ["id"],
            )

        root_tables = [
            root
            for root in CLEANED_TABLES
            if ENTITIES_BY_TABLE[root].name in listed_entities
        ]
        return publish_families(
            warehouse, map_concurrently(warehouse.spark, build_override, root_tables)
        )
