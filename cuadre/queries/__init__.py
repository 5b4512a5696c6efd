"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory is an export; queries that only read bronze tables also accept a warehouse. It is never
modified: queries that run a job use a temporary warehouse in scratch space and return the job's
output.
"""

from pyspark.sql import DataFrame, SparkSession

from cuadre.frames import Tables
from cuadre.model.entities import ENTITIES_BY_TABLE
from cuadre.operators.bronze import build_bronze_rows
from cuadre.sources.export import Export
from cuadre.sources.scratch import create_scratch_folder
from cuadre.sources.warehouse import Warehouse


def read_bronze_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the bronze tables from a warehouse or an export."""
    return (
        Warehouse.open(spark, data_dir).bronze
        if Warehouse.exists(spark, data_dir)
        else Export(spark, data_dir)
    )


def read_bronze_only_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a bronze-only table from a warehouse, or build it from an export's landed pages."""
    bronze = read_bronze_tables(spark, data_dir)
    return (
        build_bronze_rows(bronze.responses, ENTITIES_BY_TABLE[table])
        if isinstance(bronze, Export)
        else bronze[table]
    )


def create_temp_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[Export, Warehouse]:
    """Return the export and a temporary warehouse whose bronze layer is seeded from it."""
    export = Export(spark, data_dir)
    return export, Warehouse.open(spark, create_scratch_folder(spark).path, export)
