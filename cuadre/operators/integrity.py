"""Report on, repair and validate primary and foreign keys using set operations.

Keys are compared as exact strings. Regardless of how many keys are checked, the tables are unioned into one
narrow DataFrame and aggregated by key before any join, so a hot key is reduced to a single row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.errors import IntegrityError
from cuadre.frames import (
    Tables,
    fill_missing_groups,
    literal_table,
    project,
    union_with_label,
    passthrough_columns,
)
from cuadre.model.relations import PRIMARY_KEYS, Relation
from cuadre.operators.joins import join_dimensions, skew_aware_join


def _serialize_key(columns: Sequence[str]) -> Column:
    """Serialize a key to a string, or null if any part is null. Line numbers go first to avoid collisions."""
    concat_args = ", ':', ".join(
        f"CAST(`{column}` AS STRING)" for column in reversed(columns)
    )
    return F.expr(f"concat({concat_args})")


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("rows")).otherwise(0))


def group_by_child_table(relations: Sequence[Relation]) -> dict[str, list[Relation]]:
    """Group the relations by child table."""
    relations_by_child: dict[str, list[Relation]] = {}
    for relation in relations:
        relations_by_child.setdefault(relation.child, []).append(relation)
    return relations_by_child


def get_relation_tables(relations: Sequence[Relation]) -> list[str]:
    """Return the sorted names of all child and parent tables in the relations."""
    return sorted(
        {table for relation in relations for table in (relation.child, relation.parent)}
    )


def build_relations_df(spark: SparkSession, relations: Sequence[Relation]) -> DataFrame:
    """Build a DataFrame with one row per relation."""
    rows = [
        (relation.child, relation.column, relation.parent, relation.name)
        for relation in relations
    ]
    return literal_table(
        spark,
        rows,
        "child string, fk_column string, parent string, constraint_name string",
    )


def build_primary_key_report(tables: Tables) -> DataFrame:
    """Report ``row_count`` and ``key_violations`` (rows with a null or duplicate primary key) per silver table."""
    keys_df = union_with_label(
        {
            name: df.select(_serialize_key(PRIMARY_KEYS[name]).alias("key"))
            for name, df in tables.items()
        }
    )
    metrics_df = (
        keys_df.groupBy("tabla", "key")
        .agg(F.count("*").alias("rows"))
        .groupBy("tabla")
        .agg(
            F.sum("rows").alias("row_count"),
            _count_rows_where(F.isnull("key") | (F.col("rows") > 1)).alias(
                "key_violations"
            ),
        )
    )
    return fill_missing_groups(metrics_df, "tabla", tables)


def extract_foreign_keys(tables: Tables, relations: Sequence[Relation]) -> DataFrame:
    """Return ``child``, ``fk_column`` and ``key`` for each row and relation, scanning each child table once."""
    keys_by_child = {}
    for child, child_relations in group_by_child_table(relations).items():
        key_exprs = {
            relation.column: _serialize_key(relation.columns)
            for relation in child_relations
        }
        keys_by_child[child] = project(tables[child], **key_exprs).unpivot(
            [], list(key_exprs), "fk_column", "key"
        )
    return union_with_label(keys_by_child, "child")


def build_foreign_key_report(
    tables: Tables, relations: Sequence[Relation]
) -> DataFrame:
    """Report ``row_count``, ``null_keys``, ``orphans`` and distinct ``missing_parents`` per relation."""
    key_counts_df = (
        extract_foreign_keys(tables, relations)
        .groupBy("child", "fk_column", "key")
        .agg(F.count("*").alias("rows"))
    )
    relations_df = build_relations_df(key_counts_df.sparkSession, relations)
    parent_key_columns = {
        relation.parent: relation.parent_columns for relation in relations
    }
    parent_keys_df = union_with_label(
        {
            name: tables[name].select(_serialize_key(key).alias("key"))
            for name, key in parent_key_columns.items()
        },
        "parent",
    )
    is_orphan = F.isnotnull("key") & F.isnull("found")
    metrics_df = (
        key_counts_df.join(F.broadcast(relations_df), ["child", "fk_column"])
        .join(
            parent_keys_df.distinct().withColumn("found", F.lit(True)),
            ["parent", "key"],
            "left",
        )
        .groupBy("child", "fk_column")
        .agg(
            F.sum("rows").alias("row_count"),
            _count_rows_where(F.isnull("key")).alias("null_keys"),
            _count_rows_where(is_orphan).alias("orphans"),
            F.count_if(is_orphan).alias("missing_parents"),
        )
    )
    return relations_df.join(metrics_df, ["child", "fk_column"], "left").fillna(0)


def validate_primary_keys(tables: Tables) -> dict[str, int]:
    """Return each silver table's row count, or raise ``IntegrityError`` on null or duplicate primary keys."""
    report = build_primary_key_report(tables).collect()
    violations = sorted(
        f"{row.tabla} ({row.key_violations} rows)"
        for row in report
        if row.key_violations
    )
    if violations:
        raise IntegrityError(
            f"Null or repeated primary keys in {', '.join(violations)}"
        )
    return {row.tabla: row.row_count for row in report}


def validate_foreign_keys(tables: Tables, relations: Sequence[Relation]) -> None:
    """Raise ``IntegrityError`` if any relation has orphan rows."""
    report = build_foreign_key_report(tables, relations).collect()
    violations = sorted(
        f"{row.child}.{row.fk_column} ({row.orphans} rows)"
        for row in report
        if row.orphans
    )
    if violations:
        raise IntegrityError(f"Keys without a parent in {', '.join(violations)}")


def _select_parent_keys(parent_df: DataFrame, relation: Relation) -> DataFrame:
    return parent_df.select(*relation.parent_columns).toDF(*relation.columns)


def find_orphan_rows(
    child_df: DataFrame, relation: Relation, parent_df: DataFrame
) -> DataFrame:
    """Return the silver rows whose foreign key has no matching parent. Keys with a null part are ignored."""
    return skew_aware_join(
        child_df.dropna(subset=list(relation.columns)),
        _select_parent_keys(parent_df, relation),
        relation.columns,
        "left_anti",
        spread_by=PRIMARY_KEYS[relation.child],
    )


def nullify_orphans(
    df: DataFrame,
    relations: Sequence[Relation],
    parents: Tables,
    row_key: str | Sequence[str] = "source_id",
) -> DataFrame:
    """Set orphaned foreign keys to null, keeping every row. ``row_key`` uniquely identifies a row."""
    if not relations:
        return df
    match_columns = {
        relation.column: f"_found_{relation.column}" for relation in relations
    }
    parent_key_dfs = [
        _select_parent_keys(parents[relation.parent], relation).withColumn(
            match_columns[relation.column], F.col(relation.column)
        )
        for relation in relations
    ]
    return project(
        join_dimensions(df, parent_key_dfs, spread_by=row_key),
        **(passthrough_columns(*df.columns) | match_columns),
    )


def build_repair_report(
    before: Tables, after: Tables, relations: Sequence[Relation]
) -> DataFrame:
    """Count, per relation, the rows whose key was ``nulled`` by a repair, stayed ``linked`` or was ``already_null``."""
    keys_df = union_with_label(
        {
            "before": extract_foreign_keys(before, relations),
            "after": extract_foreign_keys(after, relations),
        },
        "state",
    )
    is_before = F.col("state") == "before"
    has_key = F.isnotnull("key")
    linked_count = F.count_if(~is_before & has_key)
    metrics_df = keys_df.groupBy("child", "fk_column").agg(
        (F.count_if(is_before & has_key) - linked_count).alias("nulled"),
        linked_count.alias("linked"),
        F.count_if(is_before & ~has_key).alias("already_null"),
    )
    return (
        build_relations_df(keys_df.sparkSession, relations)
        .join(metrics_df, ["child", "fk_column"], "left")
        .fillna(0)
    )
