"""Profile source data and compare it with the bronze schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.frames import (
    Tables,
    fill_missing_groups,
    literal_table,
    project,
    union_with_label,
    passthrough_columns,
)
from cuadre.functions.money import coalesce_zero
from cuadre.functions.variant import json_path, json_serialize, json_type, read_json
from cuadre.model.entities import ENTITIES, RAW_RECORD, Entity, FieldType
from cuadre.operators.bronze import extract_field
from cuadre.operators.listings import STATUS_OK, build_listing_report
from cuadre.operators.pages import delivered_records, deduplicate_pages
from cuadre.sources.scratch import materialize

_PARSED_KINDS = (FieldType.NUMBER, FieldType.DAY, FieldType.INSTANT)


def _explode_record_fields(pages: DataFrame) -> DataFrame:
    """Explode delivered records into one row per top-level ``field``. A record with no fields yields one null-field row."""
    fields = F.posexplode_outer(json_path("record", as_type="map<string,variant>"))
    records = delivered_records(deduplicate_pages(pages))
    return records.select(
        "entity", "run_id", fields.alias("position", "field", "value")
    )


def profile_fields(pages: DataFrame) -> DataFrame:
    """Report record count, first and last run, and bronze mapping status per entity, top-level field and JSON type."""
    mapped_fields = {
        (entity.name, field.path.partition(".")[0])
        for entity in ENTITIES
        for field in entity.fields
    }
    mapped_fields |= {(entity.name, entity.key) for entity in ENTITIES if entity.key}
    mapped_lookup = literal_table(
        pages.sparkSession,
        [(*pair, True) for pair in sorted(mapped_fields)],
        "entity string, field string, mapped boolean",
    )
    return (
        _explode_record_fields(pages)
        .where("field IS NOT NULL")
        .groupBy("entity", "field", json_type("value").alias("json_type"))
        .agg(
            F.count("*").alias("records"),
            F.min("run_id").alias("first_run"),
            F.max("run_id").alias("last_run"),
        )
        .join(F.broadcast(mapped_lookup), ["entity", "field"], "left")
        .fillna(False, ["mapped"])
    )


def profile_columns(pages: DataFrame) -> DataFrame:
    """Count the records in which each mapped bronze column is ``present`` and those in which it is parseable.

    Record fields are joined to the field mappings instead of projecting every column, so a single
    pass with a small query plan covers all entities.
    """
    mappings = literal_table(
        pages.sparkSession,
        [
            (
                entity.name,
                entity.table,
                field.column,
                field.kind.value,
                *field.path.partition(".")[::2],
            )
            for entity in ENTITIES
            for field in entity.fields
        ],
        "entity string, tabla string, column_name string, kind string, field string, below string",
    )
    stats = materialize(
        _compute_column_stats(
            _explode_record_fields(pages).join(
                F.broadcast(mappings), ["entity", "field"], "left"
            )
        )
    )
    record_counts = stats.groupBy("entity").agg(F.sum("first_fields").alias("records"))
    return project(
        mappings.join(stats, ["entity", "column_name"], "left").join(
            record_counts, "entity", "left"
        ),
        **passthrough_columns("tabla", "column_name"),
        records=coalesce_zero("records"),
        present=coalesce_zero("present"),
        filled=coalesce_zero("filled"),
        true_count=F.when(
            F.col("kind") == FieldType.FLAG.value, coalesce_zero("true_count")
        ),
        value_sum="value_sum",
    )


def _compute_column_stats(fields: DataFrame) -> DataFrame:
    nested_paths = {
        field.path.partition(".")[2] for entity in ENTITIES for field in entity.fields
    } - {""}
    value = F.when(F.col("below") == "", F.col("value"))
    for path in sorted(nested_paths):
        value = value.when(F.col("below") == path, json_path("value", path))

    is_kind = {kind: F.col("kind") == kind.value for kind in FieldType}
    is_present = F.isnotnull("value") & ~F.is_variant_null("value")
    parse_checks = [
        F.when(is_kind[kind], extract_field(kind, "value").isNotNull())
        for kind in _PARSED_KINDS
    ]
    return (
        fields.withColumn("value", value)
        .groupBy("entity", "column_name")
        .agg(
            # Each record has exactly one row at position 0 (or null), so these sum to the entity's record count.
            F.count_if(coalesce_zero("position") == 0).alias("first_fields"),
            F.count_if(is_present).alias("present"),
            F.count_if(F.coalesce(*parse_checks, is_present)).alias("filled"),
            F.count_if(
                is_kind[FieldType.FLAG] & extract_field(FieldType.FLAG, "value")
            ).alias("true_count"),
            F.sum(
                F.when(
                    is_kind[FieldType.NUMBER], extract_field(FieldType.NUMBER, "value")
                )
            ).alias("value_sum"),
        )
    )


def run_summary(pages: DataFrame) -> DataFrame:
    """Summarize each run: total, broken and unfinished listings, total and discarded pages, and accepted records."""
    return (
        build_listing_report(pages)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("listings"),
            F.count_if(F.col("status") != STATUS_OK).alias("broken_listings"),
            F.count_if(F.isnull("end_offset")).alias("unfinished_listings"),
            F.sum("pages").alias("pages"),
            F.sum(F.col("pages") - F.col("kept_pages")).alias("stray_pages"),
            F.sum("accepted").alias("accepted"),
            F.max("fetched_at").alias("finished_at"),
        )
    )


def detect_mapping_drift(df: DataFrame, entity: Entity) -> DataFrame:
    """For each ``id`` in a bronze table, list the columns that differ from the raw record in ``drifted``.

    Drift means the row was loaded with a different field mapping or edited manually. JSON is compared by value,
    so whitespace, key order and number formatting are ignored.
    """
    drift_exprs = []
    for field in entity.fields:
        stored_value = (
            json_serialize(read_json(field.column))
            if field.kind is FieldType.JSON
            else field.column
        )
        drift_exprs.append(
            F.when(
                ~F.equal_null(
                    stored_value, extract_field(field.kind, "record", field.path)
                ),
                field.column,
            )
        )
    parsed = df.withColumn("record", read_json(RAW_RECORD.column))
    return project(parsed, id="id", drifted=F.array_compact(F.array(drift_exprs)))


def summarize_drift(drift_by_table: Tables) -> DataFrame:
    """Aggregate ``detect_mapping_drift`` results into row and value counts per table."""
    drifted_count = F.array_size("drifted")
    stats = (
        union_with_label(drift_by_table)
        .groupBy("tabla")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(drifted_count > 0).alias("drifted_rows"),
            F.sum(drifted_count).alias("drifted_values"),
        )
    )
    return fill_missing_groups(stats, "tabla", drift_by_table)
