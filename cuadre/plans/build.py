"""Build the silver layer from bronze.

Every table depends only on bronze, so each job can be rerun independently. Jobs write a draft, validate it and
then publish it (write-audit-publish). If a job fails, readers still see the last valid tables and reports.
"""

import logging
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.analytics import sales, summaries
from cuadre.errors import IntegrityError, MalformedLinesError
from cuadre.frames import Tables, literal_table, union_by_name
from cuadre.model.children import CHILD_TABLES, TAX_TABLES
from cuadre.model.entities import CLEANED_TABLES
from cuadre.model.relations import (
    CHILD_RELATIONS,
    LOOKUP_RELATIONS,
    RELATIONS,
    TAX_RELATIONS,
    Relation,
)
from cuadre.operators import integrity
from cuadre.operators.bronze import get_nested_columns
from cuadre.operators.silver import CLEANERS, select_silver_keyed_tables
from cuadre.operators.unnest import (
    find_malformed_lines,
    unnest_lines_with_taxes,
    unnest_line_taxes,
    unnest,
)
from cuadre.session import map_concurrently, run_concurrently
from cuadre.sources.scratch import Materializer, spooling
from cuadre.sources.warehouse import Layer, Warehouse

REPAIR_REPORT_SCHEMA = (
    "child string, fk_column string, parent string, constraint_name string, "
    "nulled bigint, linked bigint, already_null bigint, skipped_because string"
)

_UNNESTED_TABLES_BY_NAME = {table.name: table for table in (*CHILD_TABLES, *TAX_TABLES)}

log = logging.getLogger(__name__)


def build_silver_table(
    bronze: Tables, name: str, lookups: Sequence[Relation] = ()
) -> DataFrame:
    """Lazily build any of the 33 silver tables from bronze, nulling its orphaned foreign keys in ``lookups``."""
    if name in _UNNESTED_TABLES_BY_NAME:
        return unnest(
            bronze[_UNNESTED_TABLES_BY_NAME[name].parent],
            _UNNESTED_TABLES_BY_NAME[name],
        )
    table_lookups = [lookup for lookup in lookups if lookup.child == name]
    parents = select_silver_keyed_tables(
        bronze, (lookup.parent for lookup in table_lookups)
    )
    return integrity.nullify_orphans(
        CLEANERS[name](bronze[name]), table_lookups, parents
    )


def get_bronze_version(bronze: Layer, name: str) -> str:
    """Return the version of a silver table's bronze source, which is stored as the silver table's note."""
    return " ".join(
        bronze.versions(
            _UNNESTED_TABLES_BY_NAME[name].parent
            if name in _UNNESTED_TABLES_BY_NAME
            else name
        )
    )


def decode_lines(
    bronze: Layer, names: Iterable[str], spool: Materializer
) -> dict[str, DataFrame]:
    """Build each line table and its tax table from a single parse, for pairs where both are in ``names``."""
    names = set(names)
    tax_tables = [
        table for table in TAX_TABLES if {table.name, table.lines.name} <= names
    ]
    decoded = map_concurrently(
        bronze.spark,
        lambda table: spool(unnest_lines_with_taxes(bronze[table.parent], table)),
        tax_tables,
    )
    line_dfs = {table.lines.name: df.drop("tax") for table, df in decoded.items()}
    return line_dfs | {
        table.name: unnest_line_taxes(df, table) for table, df in decoded.items()
    }


def write_silver(
    warehouse: Warehouse,
    names: Sequence[str],
    lookups: Sequence[Relation] = (),
    decoded: Tables | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the named silver tables without validation and return the written tables.

    Pass ``decoded`` to reuse the result of ``decode_lines`` across calls.
    """
    bronze = warehouse.bronze

    def write_table(name: str) -> DataFrame:
        df = (
            decoded[name]
            if name in decoded
            else build_silver_table(bronze, name, lookups)
        )
        return warehouse.silver.replace(name, df, note=get_bronze_version(bronze, name))

    with spooling() as spool:
        decoded = decode_lines(bronze, names, spool) if decoded is None else decoded
        return map_concurrently(warehouse.spark, write_table, names)


def validate_silver(
    silver: Layer, names: Iterable[str], relations: Sequence[Relation]
) -> dict[str, int]:
    """Raise ``IntegrityError`` on nested columns, primary key violations or foreign key violations.

    Returns the row counts, which the primary key check already computes.
    """
    pk_tables = {name: silver[name] for name in names}
    tables = {
        name: silver[name]
        for name in integrity.get_relation_tables(relations)
        if name not in pk_tables
    } | pk_tables
    nested_columns = [
        f"{name}.{column}"
        for name, df in tables.items()
        for column in get_nested_columns(df)
    ]
    if nested_columns:
        raise IntegrityError(f"Nested JSON is left in {', '.join(nested_columns)}")
    counts, _ = run_concurrently(
        silver.spark,
        lambda: integrity.validate_primary_keys(pk_tables),
        lambda: integrity.validate_foreign_keys(tables, relations),
    )
    return counts


def validate_line_parsing(bronze: Tables) -> None:
    """Raise ``MalformedLinesError`` if a non-strict build would discard a line array or a line amount."""
    error = find_malformed_lines(bronze).first()
    if error:
        raise MalformedLinesError(
            f"{error.tabla} {error.source_id!r}, line {error.linea}: {error.field} cannot be read. "
            "The strict line audit lists every such fault."
        )


def rebuild_headers(warehouse: Warehouse) -> DataFrame:
    """Rebuild the 17 cleaned tables, publish the summary reports, and reconcile the row counts."""
    with warehouse.all_or_nothing() as draft:
        silver = write_silver(draft, CLEANED_TABLES)
        reconciliation_df, *_ = run_concurrently(
            draft.spark,
            lambda: draft.reports.replace(
                "row_counts", summaries.reconcile_counts(draft.bronze, silver)
            ),
            lambda: integrity.validate_primary_keys(silver),
            lambda: publish_summary_metrics(draft),
        )
    return reconciliation_df


def publish_summary_metrics(warehouse: Warehouse) -> None:
    """Write the three summary reports that are reviewed after every build."""
    silver = warehouse.silver
    reports = {
        "contact_profile": summaries.contact_profile(silver["contactos"]),
        "quotes_by_status": summaries.quotes_by_status(silver["cotizaciones"]),
        "payments_by_type": summaries.payments_by_type(silver["pagos"]),
    }
    map_concurrently(
        warehouse.spark,
        lambda name: warehouse.reports.replace(name, reports[name]),
        reports,
    )


def publish_sales_facts(warehouse: Warehouse) -> DataFrame:
    """Write the invoice line facts partitioned by ``month``; lines without a date go to the ``undated`` partition."""
    month = F.coalesce(F.date_format("fecha", "yyyy-MM"), F.lit("undated"))
    # Rebalance so each partition's file count scales with its size, instead of writing one file per task.
    facts_df = (
        sales.invoice_line_facts(warehouse.bronze)
        .withColumn("month", month)
        .hint("rebalance", "month")
    )
    return warehouse.reports.replace(
        "invoice_line_facts", facts_df, partition_by=["month"]
    )


def rebuild_child_tables(
    warehouse: Warehouse, strict: bool = False
) -> dict[str, DataFrame]:
    """Rebuild the 11 child tables. With ``strict``, malformed lines fail the job before anything is written."""
    if strict:
        validate_line_parsing(warehouse.bronze)
    return _rebuild_dependent_tables(warehouse, CHILD_RELATIONS)


def rebuild_line_taxes(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Rebuild the five line-tax tables."""
    return _rebuild_dependent_tables(warehouse, TAX_RELATIONS)


def _rebuild_dependent_tables(
    warehouse: Warehouse, relations: Sequence[Relation]
) -> dict[str, DataFrame]:
    """Rebuild the child tables of ``relations``, plus any related tables needed to avoid new orphans."""
    children = [relation.child for relation in relations]
    missing_parents = sorted(
        {
            relation.parent
            for relation in relations
            if relation.parent not in warehouse.silver
        }
    )
    names, enforced_relations = _include_stale_related_tables(
        warehouse, [*children, *missing_parents]
    )
    with warehouse.all_or_nothing() as draft:
        written_tables = write_silver(
            draft,
            names,
            [
                relation
                for relation in enforced_relations
                if relation in LOOKUP_RELATIONS
            ],
        )
        validate_silver(
            draft.silver, names, list(dict.fromkeys([*relations, *enforced_relations]))
        )
    return {name: written_tables[name] for name in children}


def _include_stale_related_tables(
    warehouse: Warehouse, names: list[str]
) -> tuple[list[str], list[Relation]]:
    """Return ``names`` plus related tables made stale by a sync, and the relations to enforce after the rebuild.

    Lines must come from the same bronze version as their parents, and taxes from the same version as their lines.
    Lookups that currently have no orphans (e.g. after a repair) must stay valid when a header is rebuilt, so their
    parent tables must be up to date too.
    """
    silver, names = warehouse.silver, list(names)
    existing_tables = set(silver)
    stale_tables = {
        name
        for name in existing_tables
        if silver.note(name) not in (None, get_bronze_version(warehouse.bronze, name))
    }
    relations = [
        relation
        for relation in RELATIONS
        if {relation.child, relation.parent} <= {*existing_tables, *names}
    ]
    if lookups := [
        relation
        for relation in relations
        if relation in LOOKUP_RELATIONS and relation.child in stale_tables
    ]:
        violated_constraints = {
            row.constraint_name
            for row in integrity.build_foreign_key_report(silver, lookups).collect()
            if row.orphans
        }
        relations = [
            relation
            for relation in relations
            if relation.name not in violated_constraints
        ]

    for name in names:
        parents = {relation.parent for relation in relations if relation.child == name}
        children = {
            relation.child
            for relation in relations
            if relation.parent == name and relation not in LOOKUP_RELATIONS
        }
        names += sorted((parents | children) & stale_tables - set(names))
    return names, [
        relation
        for relation in relations
        if relation.child in names and relation.child in stale_tables
    ]


def repair_relations(
    tables: Tables, silver: Layer, lookups: Sequence[Relation] = LOOKUP_RELATIONS
) -> DataFrame:
    """Null orphaned foreign keys in ``tables``, write the repaired tables to ``silver``, and report on each lookup.

    ``tables`` may be ``silver`` itself. Each table is written once, regardless of how many lookups it has.
    Lookups with a missing table or column are skipped, with the reason recorded in the report.
    """
    original_tables = {
        name: tables[name]
        for name in integrity.get_relation_tables(lookups)
        if name in tables
    }
    skip_reasons = {
        lookup: reason
        for lookup in lookups
        if (reason := _get_repair_blocker(original_tables, lookup))
    }
    for lookup, reason in skip_reasons.items():
        log.warning("Skipping %s: %s", lookup.name, reason)
    skipped_df = literal_table(
        silver.spark,
        [
            (
                lookup.child,
                lookup.column,
                lookup.parent,
                lookup.name,
                None,
                None,
                None,
                reason,
            )
            for lookup, reason in skip_reasons.items()
        ],
        REPAIR_REPORT_SCHEMA,
    )
    repairable_lookups = [lookup for lookup in lookups if lookup not in skip_reasons]
    if not repairable_lookups:
        return skipped_df
    lookups_by_child = integrity.group_by_child_table(repairable_lookups)
    draft = silver.draft(uuid.uuid4().hex)

    def repair_table(name: str) -> DataFrame:
        return draft.rewrite(
            name,
            integrity.nullify_orphans(
                original_tables[name], lookups_by_child[name], original_tables
            ),
        )

    repaired_tables = original_tables | map_concurrently(
        silver.spark, repair_table, lookups_by_child
    )
    integrity.validate_foreign_keys(repaired_tables, repairable_lookups)
    draft.publish()
    return union_by_name(
        [
            integrity.build_repair_report(
                original_tables, repaired_tables, repairable_lookups
            ),
            skipped_df,
        ]
    )


def _get_repair_blocker(tables: Tables, lookup: Relation) -> str | None:
    for table, columns in (
        (lookup.child, lookup.columns),
        (lookup.parent, lookup.parent_columns),
    ):
        if table not in tables:
            return f"table {table} is missing"
        for column in columns:
            if column not in tables[table].columns:
                return f"column {table}.{column} is missing"
    return None
