"""Read an export: a folder of Parquet files with existing bronze tables, raw API responses and sync state."""

from collections.abc import Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cuadre.frames import empty_table
from cuadre.model.entities import ENTITIES_BY_TABLE, CATALOG_TABLES
from cuadre.session import configure_session
from cuadre.sources.folders import Folder
from cuadre.sources.landing import RESPONSE_SCHEMA

SYNC_STATE = "sync_metadata"
SYNC_STATE_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("last_full", TimestampType()),
        StructField("last_incr", TimestampType()),
        StructField("updated_at", TimestampType()),
    ]
)
BRONZE_SCHEMAS = {
    table: entity.schema for table, entity in ENTITIES_BY_TABLE.items()
} | {SYNC_STATE: SYNC_STATE_SCHEMA}

_RESPONSES_FILE = "api_pages.parquet"
_REVIEWS_FILE = "pagos_revisados.parquet"
_CATALOGS_FILE = "catalogos.parquet"
_CATALOG_FIELDS = {
    field.name: field for table in CATALOG_TABLES for field in BRONZE_SCHEMAS[table]
}
CATALOGS_SCHEMA = StructType(
    [StructField("tabla", StringType()), *_CATALOG_FIELDS.values()]
)
_REVIEWED_PAYMENT_COLUMNS = (
    "tipo",
    "fecha",
    "monto",
    "estado",
    "metodo_pago",
    "cliente_id",
    "cuenta_bancaria_id",
)
REVIEWS_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        *(BRONZE_SCHEMAS["pagos"][column] for column in _REVIEWED_PAYMENT_COLUMNS),
        StructField("veredicto", StringType()),
    ]
)


class Export(Mapping[str, DataFrame]):
    """Read-only mapping of bronze table names to DataFrames, each read from ``<table>.parquet``.

    The eight small catalog tables share ``catalogos.parquet``, with ``tabla`` as the discriminator column.
    A bronze table without a file is not ``in`` the export, but looking it up returns an empty DataFrame
    with the full schema. If no ``path`` is given, this applies to every table.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = configure_session(spark)
        self.path = path and Folder(spark, path).uri
        self._opened: dict[str, DataFrame] = {}

    def __contains__(self, table: object) -> bool:
        return table in BRONZE_SCHEMAS and self._file_of(table) in self._files

    def __iter__(self) -> Iterator[str]:
        return (table for table in BRONZE_SCHEMAS if table in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            schema = BRONZE_SCHEMAS[table]
            if table in CATALOG_TABLES:
                self._opened[table] = self._catalogs.where(
                    F.col("tabla") == table
                ).select(*schema.names)
            else:
                self._opened[table] = self._read(self._file_of(table), schema)
        return self._opened[table]

    @cached_property
    def responses(self) -> DataFrame:
        """The API responses that have landed since the tables were written."""
        return self._read(_RESPONSES_FILE, RESPONSE_SCHEMA)

    @cached_property
    def reviewed_payments(self) -> DataFrame:
        """Additional payments labeled by a bookkeeper in ``veredicto``: correct, wrong, or null if undecided."""
        return self._read(_REVIEWS_FILE, REVIEWS_SCHEMA)

    @cached_property
    def _files(self) -> set[str]:
        if not self.path:
            return set()
        files = {
            name
            for name in Folder(self.spark, self.path).names()
            if name.endswith(".parquet")
        }
        if not files:
            raise FileNotFoundError(f"No exported tables in {self.path}")
        return files

    @cached_property
    def _catalogs(self) -> DataFrame:
        return self._read(_CATALOGS_FILE, CATALOGS_SCHEMA)

    @staticmethod
    def _file_of(table: str) -> str:
        return _CATALOGS_FILE if table in CATALOG_TABLES else f"{table}.parquet"

    def _read(self, filename: str, schema: StructType) -> DataFrame:
        if filename not in self._files:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{filename}")
