"""Tests that the declared data model is complete and matches the stored tables."""

from pyspark.sql import functions as F

from cuadre.functions.variant import read_json
from cuadre.model.children import CHILD_TABLES, TAX_TABLES
from cuadre.model.entities import (
    ENTITIES_BY_TABLE,
    CLEANED_TABLES,
    DOCUMENT_TABLES,
    ENTITIES,
    MASTER_TABLES,
    STATIC_ENTITIES,
    TRANSACTIONAL_ENTITIES,
)
from cuadre.model.relations import (
    LOOKUP_RELATIONS,
    PRIMARY_KEYS,
    RELATIONS,
    SOFT_REFERENCES,
)
from cuadre.operators.bronze import bronze_rows, drop_nested_columns, get_nested_columns
from cuadre.plans.build import build_silver_table
from cuadre.session import map_concurrently
from cuadre.sources.export import Export
from tests.compare import assert_same_rows


def test_model_size():
    assert (
        len(STATIC_ENTITIES),
        len(TRANSACTIONAL_ENTITIES),
        sum(len(entity.fields) for entity in ENTITIES),
    ) == (14, 13, 256)
    assert (
        len(CLEANED_TABLES),
        len(CHILD_TABLES),
        len(TAX_TABLES),
        len(PRIMARY_KEYS),
    ) == (17, 11, 5, 33)
    assert (len(LOOKUP_RELATIONS), len({relation.name for relation in RELATIONS})) == (
        25,
        41,
    )


def test_declared_schemas_match_parquet_schemas(spark, sample_dir):
    export = Export(spark, sample_dir)
    for table in MASTER_TABLES + DOCUMENT_TABLES:
        assert (
            export[table].dtypes
            == spark.read.parquet(f"{sample_dir}/{table}.parquet").dtypes
        )


def test_stored_rows_can_be_rebuilt_from_raw_payloads(spark, sample_dir):
    export = Export(spark, sample_dir)

    def assert_round_trip(table):
        stored_df = export[table]
        records = stored_df.select(
            "id",
            read_json("datos_originales").alias("record"),
            F.col("sincronizado_en").alias("fetched_at"),
        )
        assert_same_rows(
            drop_nested_columns(bronze_rows(records, ENTITIES_BY_TABLE[table])),
            drop_nested_columns(stored_df),
        )

    map_concurrently(spark, assert_round_trip, CLEANED_TABLES)


def test_silver_tables_from_empty_export_are_flat_and_have_key_columns(spark):
    empty_export = Export(spark)
    silver = {name: build_silver_table(empty_export, name) for name in PRIMARY_KEYS}
    assert get_nested_columns(empty_export["pagos"]) == [
        "facturas_compra_aplicadas",
        "datos_originales",
    ]
    for name, primary_key in PRIMARY_KEYS.items():
        assert tuple(silver[name].columns[: len(primary_key)]) == primary_key
        assert get_nested_columns(silver[name]) == []
    for relation in RELATIONS + SOFT_REFERENCES:
        assert set(relation.columns) <= set(silver[relation.child].columns)
        assert relation.parent_columns == PRIMARY_KEYS[relation.parent]
