"""Update an existing silver layer incrementally. Write volume scales with the change set, not with table size."""

from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.frames import Tables, empty_table, project, union_by_name, union_with_label
from cuadre.model.children import ChildTable, TaxTable, get_descendant_tables
from cuadre.model.entities import ENTITIES_BY_NAME, ENTITIES_BY_TABLE, CLEANED_TABLES
from cuadre.model.relations import LOOKUP_RELATIONS, Relation
from cuadre.operators.bronze import bronze_rows
from cuadre.operators.joins import skew_aware_join
from cuadre.operators.listings import get_accepted_records
from cuadre.operators.pages import get_latest_records, select_pages
from cuadre.operators.silver import with_silver_keys
from cuadre.operators.unnest import unnest
from cuadre.plans.build import build_silver_table
from cuadre.session import map_concurrently
from cuadre.sources.scratch import materialize, spooled
from cuadre.sources.warehouse import Layer, Warehouse


def merge_landed(
    warehouse: Warehouse,
    responses_df: DataFrame,
    tables: Sequence[str] = tuple(ENTITIES_BY_TABLE),
    lookups: Sequence[Relation] = LOOKUP_RELATIONS,
) -> DataFrame:
    """Run ``merge_changes`` on the latest accepted version of each landed record for ``tables`` (default: all 27)."""
    latest_df = get_latest_records(
        get_accepted_records(
            select_pages(responses_df, [ENTITIES_BY_TABLE[table] for table in tables])
        )
    )
    with spooled(latest_df.drop("arrival"), partition_by=["entity"]) as records_df:
        changes = {}
        for (name,) in records_df.select("entity").distinct().collect():
            entity = warehouse.bronze.entity(ENTITIES_BY_NAME[name].table)
            changes[entity.table] = bronze_rows(
                records_df.where(F.col("entity") == name), entity
            )
        return merge_changes(warehouse, changes, lookups)


def merge_changes(
    warehouse: Warehouse,
    changes: Tables,
    lookups: Sequence[Relation] = LOOKUP_RELATIONS,
) -> DataFrame:
    """Upsert each table's changes into bronze and update silver to match a full rebuild with ``lookups``.

    A changed document's header, lines and taxes are replaced, and obsolete lines and taxes are deleted.
    A nulled foreign key is restored if its parent row is among the changes. Silver tables that
    have not been built are skipped. The merge is idempotent.

    Returns ``tabla``, ``source_id`` and ``change`` (inserted, updated or relinked) for each affected header.
    """

    def upsert_bronze(table: str) -> DataFrame | None:
        changes_df = materialize(changes[table])
        if changes_df.isEmpty():
            return None
        warehouse.bronze.merge(table, ["id"], changes_df)
        return changes_df

    applied_changes = {
        table: df
        for table, df in map_concurrently(
            warehouse.spark, upsert_bronze, changes
        ).items()
        if df is not None
    }
    candidate_tables = {
        *applied_changes,
        *(lookup.child for lookup in lookups if lookup.parent in applied_changes),
    }
    affected_tables = [
        table
        for table in CLEANED_TABLES
        if table in candidate_tables and table in warehouse.silver
    ]
    if not affected_tables:
        return empty_table(
            warehouse.spark, "tabla string, source_id string, change string"
        )
    return union_with_label(
        map_concurrently(
            warehouse.spark,
            lambda table: _merge_table(warehouse, table, applied_changes, lookups),
            affected_tables,
        )
    )


def _merge_table(
    warehouse: Warehouse, table: str, changes: Tables, lookups: Sequence[Relation]
) -> DataFrame:
    silver = warehouse.silver
    bronze_df = warehouse.bronze[table]
    affected_df = materialize(
        _find_affected_rows(silver[table], bronze_df, table, changes, lookups)
    )
    affected_bronze_df = bronze_df.join(
        affected_df.select(F.col("source_id").alias("id")), "id", "left_semi"
    )
    headers_df = build_silver_table(
        ChainMap({table: affected_bronze_df}, warehouse.bronze), table, lookups
    )
    silver.patch(table, ["source_id"], headers_df)

    def replace_child_rows(child: ChildTable | TaxTable) -> None:
        parent_keys_df = changes[table].select(F.col("id").alias(child.key))
        silver.patch(
            child.name,
            [child.key],
            unnest(changes[table], child),
            removed=parent_keys_df,
        )

    if table in changes:
        map_concurrently(
            silver.spark,
            replace_child_rows,
            [child for child in get_descendant_tables(table) if child.name in silver],
        )
    return affected_df


def _find_affected_rows(
    silver_df: DataFrame,
    bronze_df: DataFrame,
    table: str,
    changes: Tables,
    lookups: Sequence[Relation],
) -> DataFrame:
    affected_dfs = []
    if table in changes:
        changed_ids_df = changes[table].select(F.col("id").alias("source_id"))
        existing_ids_df = silver_df.select("source_id").join(
            changed_ids_df, "source_id", "left_semi"
        )
        affected_dfs += [
            changed_ids_df.withColumn("change", F.lit("inserted")),
            existing_ids_df.withColumn("change", F.lit("updated")),
        ]
    for lookup in lookups:
        if lookup.child == table and lookup.parent in changes:
            parent_keys_df = changes[lookup.parent].select(
                F.col("id").alias(lookup.column)
            )
            referencing_ids_df = _find_referencing_rows(
                with_silver_keys(bronze_df, table), lookup, parent_keys_df
            ).select("source_id")
            to_relink_df = silver_df.where(F.isnull(lookup.column)).join(
                referencing_ids_df, "source_id", "left_semi"
            )
            affected_dfs.append(
                project(to_relink_df, source_id="source_id", change=F.lit("relinked"))
            )
    precedence = F.array_position(
        F.lit(["relinked", "inserted", "updated"]), F.col("change")
    )
    return (
        union_by_name(affected_dfs)
        .groupBy("source_id")
        .agg(F.max_by("change", precedence).alias("change"))
    )


def _find_referencing_rows(
    df: DataFrame, lookup: Relation, keys_df: DataFrame
) -> DataFrame:
    return skew_aware_join(
        df,
        keys_df.toDF(lookup.column),
        lookup.column,
        "left_semi",
        spread_by="source_id",
    )


def delete_rows(silver: Layer, table: str, ids_df: DataFrame) -> DataFrame:
    """Delete rows from a cleaned table by ``source_id``, preserving referential integrity.

    Lookup keys that reference a deleted row are set to null, and the delete cascades to its lines,
    taxes and links. Dependents are updated first, so no foreign key is ever orphaned and a failed
    delete is safe to retry. The rows remain in bronze.

    Returns ``tabla``, ``source_id``, ``action`` (deleted or nulled) and ``deleted_id`` for each affected header.
    """
    delete_ids_df = materialize(
        silver[table].select("source_id").join(ids_df, "source_id", "left_semi")
    )

    def nullify_references(lookup: Relation) -> DataFrame:
        referencing_df = _find_referencing_rows(
            silver[lookup.child], lookup, delete_ids_df
        )
        silver.patch(
            lookup.child,
            ["source_id"],
            referencing_df.withColumn(lookup.column, F.lit(None).cast("string")),
        )
        return project(
            referencing_df,
            source_id="source_id",
            action=F.lit("nulled"),
            deleted_id=lookup.column,
        )

    referencing_lookups = [
        lookup
        for lookup in LOOKUP_RELATIONS
        if lookup.parent == table and lookup.child in silver
    ]
    nulled_by_table = {
        lookup.child: df
        for lookup, df in map_concurrently(
            silver.spark, nullify_references, referencing_lookups
        ).items()
    }
    for child in get_descendant_tables(table):
        if child.name in silver:
            silver.delete(child.name, delete_ids_df.toDF(child.key))
    silver.delete(table, delete_ids_df)

    deleted_df = project(
        delete_ids_df,
        source_id="source_id",
        action=F.lit("deleted"),
        deleted_id="source_id",
    )
    return union_with_label({table: deleted_df, **nulled_by_table})
