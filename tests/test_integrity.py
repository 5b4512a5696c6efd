"""Tests for key validation and repair, and for referential integrity after silver merges and deletes."""

import pytest

from cuadre.errors import IntegrityError
from cuadre.frames import literal_table
from cuadre.model.children import get_descendant_tables
from cuadre.model.entities import ENTITIES_BY_TABLE
from cuadre.model.relations import LOOKUP_RELATIONS, TAX_RELATIONS
from cuadre.operators import integrity
from cuadre.operators.bronze import build_bronze_rows
from cuadre.plans import build
from cuadre.plans.changes import delete_rows, merge_changes
from cuadre.sources.export import Export
from cuadre.sources.warehouse import Layer, Warehouse
from tests.compare import assert_same_rows, collect_table_contents
from tests.exports import stored


def test_counts_null_and_duplicate_primary_keys(spark):
    rows = [
        ("1", 1),
        ("1", 1),
        ("1", 11),
        ("11", 1),
        ("1:1", 1),
        ("2", None),
        (None, 1),
    ]
    tables = {
        "cotizaciones_items": literal_table(
            spark, rows, "cotizacion_source_id string, linea bigint"
        )
    }
    assert_same_rows(
        integrity.build_primary_key_report(tables), [("cotizaciones_items", 7, 4)]
    )
    with pytest.raises(IntegrityError, match=r"cotizaciones_items \(4 rows\)"):
        integrity.validate_primary_keys(tables)


def test_partially_null_composite_foreign_key_is_not_an_orphan(spark):
    relation = TAX_RELATIONS[0]
    lines = literal_table(spark, [("1", 1)], "factura_source_id string, linea bigint")
    taxes = literal_table(
        spark,
        [("1", 1, 1), ("1", 2, 1), ("9", None, 1)],
        "factura_source_id string, item_linea bigint, impuesto_linea bigint",
    )
    assert_same_rows(integrity.find_orphan_rows(taxes, relation, lines), [("1", 2, 1)])
    report = integrity.build_foreign_key_report(
        {relation.child: taxes, relation.parent: lines}, [relation]
    )
    assert_same_rows(report.select("row_count", "null_keys", "orphans"), [(3, 1, 1)])


def test_json_column_in_silver_fails_validation(open_warehouse):
    _, warehouse = open_warehouse()
    warehouse.silver.replace(
        "pagos", warehouse.bronze["pagos"].withColumnRenamed("id", "source_id")
    )
    with pytest.raises(IntegrityError, match="pagos.datos_originales"):
        build.validate_silver(warehouse.silver, ["pagos"], [])


def test_repair_is_idempotent_and_skips_missing_tables_and_columns(spark, tmp_path):
    silver = Layer(spark, str(tmp_path))
    contacts = list(zip("abcde", ["1", "9", "9", "01", None]))
    silver.replace(
        "contactos",
        literal_table(spark, contacts, "source_id string, vendedor_id string"),
    )
    silver.replace("usuarios", literal_table(spark, [("1",)], "source_id string"))

    for expected in [(3, 1, 1), (0, 1, 4)]:
        report = {
            row.constraint_name: row
            for row in build.repair_relations(silver, silver).collect()
        }
        repaired = report.pop("fk_contactos_vendedor_id")
        assert (repaired.nulled, repaired.linked, repaired.already_null) == expected
        assert_same_rows(
            silver["contactos"], [("a", "1"), *((key, None) for key in "bcde")]
        )
    assert (
        report["fk_contactos_termino_pago_id"].skipped_because
        == "column contactos.termino_pago_id is missing"
    )
    assert (
        report["fk_productos_categoria_id"].skipped_because
        == "table productos is missing"
    )
    assert len(report) == 24
    assert build.repair_relations({}, silver).columns == list(repaired.asDict())


def test_merge_matches_rebuild_and_is_idempotent(spark, awkward_dir, tmp_path):
    export = Export(spark, awkward_dir)
    warehouse = Warehouse.open(spark, str(tmp_path), export)
    table_names = [
        "cotizaciones",
        "pagos",
        "contactos",
        *(child.name for child in get_descendant_tables("cotizaciones")),
    ]
    build.write_silver(warehouse, table_names, LOOKUP_RELATIONS)
    updates = {
        table: build_bronze_rows(export.responses, ENTITIES_BY_TABLE[table])
        for table in ("cotizaciones", "contactos")
    }

    change_types = {row.change for row in merge_changes(warehouse, updates).collect()}
    merged = collect_table_contents(warehouse.silver)
    assert change_types == {"inserted", "updated", "relinked"}

    assert {row.change for row in merge_changes(warehouse, updates).collect()} == {
        "updated"
    }
    assert collect_table_contents(warehouse.silver) == merged

    build.write_silver(warehouse, table_names, LOOKUP_RELATIONS)
    assert collect_table_contents(warehouse.silver) == merged


def test_delete_is_idempotent_and_preserves_bronze_rows(spark, open_warehouse):
    _, warehouse = open_warehouse(
        contactos=[stored("contactos", {"id": key}) for key in (1, 2)],
        pagos=[
            stored("pagos", {"id": key, "client": {"id": key}}) for key in (1, 2, 3)
        ],
    )
    silver = warehouse.silver
    ids = literal_table(spark, [("1",), ("1",), ("3",)], "source_id string")
    build.write_silver(warehouse, ["contactos", "pagos"])

    affected = delete_rows(silver, "contactos", ids)
    assert_same_rows(
        affected, [("contactos", "1", "deleted", "1"), ("pagos", "1", "nulled", "1")]
    )
    assert delete_rows(silver, "contactos", ids).isEmpty()
    assert_same_rows(
        silver["pagos"].select("source_id", "contacto_source_id"),
        [("1", None), ("2", "2"), ("3", "3")],
    )
    assert (silver["contactos"].count(), warehouse.bronze["contactos"].count()) == (
        1,
        2,
    )
