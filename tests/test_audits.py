"""Tests for audits and account statements, using handcrafted records and expected results."""

from cuadre.queries import audits, ingestion, reports
from tests.compare import assert_same_rows
from tests.exports import stored, write_export


def test_mapping_drift_compares_json_columns_by_value(spark, tmp_path):
    def make_invoice(invoice_id, items):
        return stored(
            "facturas_venta", {"id": invoice_id, "items": [{"id": 1, "total": 5}]}
        ) | {"items": items}

    invoices = [
        make_invoice(1, "[]"),
        make_invoice(2, None),
        make_invoice(3, ' [{"total": 0.50e1, "id": 1.0}]'),
    ]
    drift = ingestion.bronze_mapping_drift(
        spark, write_export(tmp_path, facturas_venta=invoices)
    )
    assert_same_rows(drift.where("row_count > 0"), [("facturas_venta", 3, 2, 2)])


def test_unverifiable_credit_notes_are_not_marked_ok(spark, tmp_path):
    # Each case is (expected status, invoice client, invoice total, credit note client, credit note amount).
    cases = [
        ("ok", 1, 10, 1, 10),
        ("unknown_total", 1, None, 1, 999_999),
        ("unknown_client", None, 10, 1, 5),
        ("unknown_client", 1, 10, None, 5),
        ("unknown_credit", 1, 10, 1, "N/D"),
        ("over_credited", None, 10, 1, 11),
        ("other_client", 1, None, 2, 5),
    ]
    invoices, notes = [], []
    for key, (_, client, total, credited_client, amount) in enumerate(cases):
        invoices.append(
            stored(
                "facturas_venta", {"id": key, "client": {"id": client}, "total": total}
            )
        )
        note = {
            "id": key,
            "client": {"id": credited_client},
            "invoices": [{"id": key, "amount": amount}],
        }
        notes.append(stored("notas_credito", note))
    path = write_export(tmp_path, facturas_venta=invoices, notas_credito=notes)
    report = audits.credit_note_reconciliation(spark, path)
    assert_same_rows(
        report.select("factura_source_id", "status"),
        [(str(i), case[0]) for i, case in enumerate(cases)],
    )


def test_only_issued_debit_notes_reduce_supplier_balance(spark, tmp_path):
    bill = stored(
        "facturas_compra",
        {"id": "bill", "provider": {"id": 2}, "date": "2025-01-01", "total": 100},
    )
    notes = [
        stored(
            "notas_debito",
            {
                "id": status,
                "client": {"id": 2},
                "date": "2025-01-02",
                "total": 30,
                "emissionStatus": status,
            },
        )
        for status in ("draft", "issued", "void")
    ]
    statement = reports.supplier_statement(
        spark, write_export(tmp_path, facturas_compra=[bill], notas_debito=notes)
    )
    assert_same_rows(
        statement.select("source_id", "balance"), [("bill", 100), ("issued", 70)]
    )


def test_relation_audit_lists_key_columns_and_types(spark, tmp_path):
    report = audits.relation_audit(spark, write_export(tmp_path))
    assert_same_rows(
        report.where("child IN ('productos', 'cotizaciones_items_impuestos')").select(
            report.columns[2:6]
        ),
        [
            ("categoria_id", "categorias_productos", "source_id", "string"),
            (
                "cotizacion_source_id, item_linea",
                "cotizaciones_items",
                "cotizacion_source_id, linea",
                "string, bigint",
            ),
        ],
    )
