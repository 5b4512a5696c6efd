"""Queries for the cleaned silver tables, before foreign key repair."""

from pyspark.sql import DataFrame, SparkSession

from cuadre.frames import union_with_label
from cuadre.model.entities import LOOKUP_CATALOG_TABLES
from cuadre.operators.silver import CLEANERS
from cuadre.plans import build
from cuadre.queries import read_bronze_tables, create_temp_warehouse


def _clean_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return CLEANERS[table](read_bronze_tables(spark, data_dir)[table])


def _clean_and_union_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> DataFrame:
    bronze = read_bronze_tables(spark, data_dir)
    return union_with_label({table: CLEANERS[table](bronze[table]) for table in tables})


def silver_contactos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts with tax id, client and supplier flags, ten-digit phone number and flattened address."""
    return _clean_table(spark, data_dir, "contactos")


def silver_productos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with prices, cost, stock and VAT flag."""
    return _clean_table(spark, data_dir, "productos")


def silver_usuarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users (the sellers referenced by other tables) with full name, role and digits-only phone number."""
    return _clean_table(spark, data_dir, "usuarios")


def silver_facturas_venta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales invoice headers with fiscal number, numeric discount and tax, and line count."""
    return _clean_table(spark, data_dir, "facturas_venta")


def silver_cotizaciones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quote headers with currency, exchange rate and line count."""
    return _clean_table(spark, data_dir, "cotizaciones")


def silver_pagos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming and outgoing payment headers."""
    return _clean_table(spark, data_dir, "pagos")


def silver_facturas_compra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supplier bill headers."""
    return _clean_table(spark, data_dir, "facturas_compra")


def silver_ordenes_compra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase order headers."""
    return _clean_table(spark, data_dir, "ordenes_compra")


def silver_notas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of credit note and debit note headers."""
    return _clean_and_union_tables(
        spark, data_dir, "notas_credito", "notas_debito"
    ).select(
        *("tabla", "source_id", "cliente_source_id", "fecha", "tipo", "estado"),
        *(
            "subtotal",
            "descuento_monto",
            "impuesto_monto",
            "total",
            "saldo",
            "total_aplicado",
        ),
        *("bodega_id", "centro_costo_id", "observaciones", "source_sync_at"),
    )


def silver_catalogos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the seven lookup catalogs."""
    return _clean_and_union_tables(spark, data_dir, *LOOKUP_CATALOG_TABLES).select(
        *(
            "tabla",
            "source_id",
            "nombre",
            "codigo",
            "descripcion",
            "tipo",
            "porcentaje",
            "dias",
        ),
        *(
            "es_principal",
            "centro_costo_id",
            "tipo_retencion_606",
            "calculado_por",
            "numero",
        ),
        *("saldo_inicial", "fecha_saldo_inicial", "estado", "source_sync_at"),
    )


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 17 cleaned tables and the summary reports, and return silver and bronze row counts."""
    _, warehouse = create_temp_warehouse(spark, data_dir)
    return build.rebuild_headers(warehouse)
