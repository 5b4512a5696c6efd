"""Versioned table storage on plain, append-only Parquet folders.

Each write goes to a new numbered folder, which becomes visible once it is marked complete. Readers
therefore never see a partial write, and a job may read a table while it writes the next version::

    bronze/pagos/00000007-snapshot/                 all rows
    bronze/pagos/00000008-patch-id/                 changed rows, keyed by id
    bronze/pagos/00000025-since-00000009-patch-id/  patches from version 9 onward, merged into one
    silver/pagos/00000003-draft-5f0c-snapshot/      visible only once silver/_published/5f0c exists

Patches avoid rewriting a large table for a small change. Drafts let several tables be validated before
any reader sees them, and then published atomically. Concurrent writes to a table are not supported.
"""

import copy
import json
import math
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import astuple, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuadre.frames import Tables, estimate_size_bytes, upsert
from cuadre.model.entities import ENTITIES_BY_TABLE, Entity, Field, FieldType
from cuadre.sources.export import BRONZE_SCHEMAS, Export
from cuadre.sources.folders import Folder

# Above this many patches, a table's newest and smallest patches are merged to keep reads cheap.
PATCH_MERGE_THRESHOLD = 16
# Compact patches into a new snapshot once they reach both this fraction of the old one and this minimum size.
COMPACTION_RATIO = 0.25
FOLD_MIN_BYTES = 32 << 20

_SNAPSHOT, _PATCH = "snapshot", "patch"
_VERSION_PATTERN = re.compile(
    r"(?P<number>\d+)(?:-draft-(?P<draft>\w+))?(?:-since-(?P<since>\d+))?-(?:snapshot|patch-.+)"
)
_PATCH_NUMBER, _REMOVED = "_patch", "_removed"
_COMPLETE = "_SUCCESS"
_NOTE = "_note"
_PUBLISHED = "_published"
_ORIGIN_FILE = "export.txt"


class Layer(Mapping[str, DataFrame]):
    """Mapping of table names to the current state of each table in a folder.

    A table without a snapshot uses its rows in ``seed`` as the base; the seed is never modified.
    A DataFrame read from the layer is a point-in-time view, unaffected by later writes.
    """

    def __init__(self, spark: SparkSession, path: str, seed: Tables | None = None):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._seed = {} if seed is None else seed
        self._draft: str | None = None
        self._last_read: dict[str, tuple[str, DataFrame]] = {}

    def __contains__(self, table: object) -> bool:
        return bool(self.versions(table)) or table in self._seed

    def __iter__(self) -> Iterator[str]:
        return (
            table
            for table in sorted({*self._folder.names(), *self._seed} - {_PUBLISHED})
            if table in self
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def __getitem__(self, table: str) -> DataFrame:
        base, patches = self._parts(table)
        if not patches:
            return base
        key = _parse_patch_key(patches[0])
        changes = self._changes(table, base, patches)
        latest_changes = (
            _get_latest_changes(changes, key) if len(patches) > 1 else changes
        )
        return upsert(
            base,
            latest_changes.where(~F.col(_REMOVED)).select(*base.columns),
            key,
            replaced=changes,
        )

    def versions(self, table: str) -> list[str]:
        """Return a table's active version folders: its latest snapshot and any subsequent patches."""
        active_versions, superseded_from = [], math.inf
        for version in filter(
            None, map(_VERSION_PATTERN.fullmatch, reversed(self._folder.names(table)))
        ):
            if int(version["number"]) < superseded_from and self._counts(
                table, version
            ):
                active_versions.insert(0, version[0])
                if version[0].endswith(_SNAPSHOT):
                    break
                superseded_from = int(version["since"] or version["number"])
        return active_versions

    def has_snapshot(self, table: str) -> bool:
        """Return whether a table has a full snapshot in this layer, and so no longer depends on the seed."""
        return any(version.endswith(_SNAPSHOT) for version in self.versions(table))

    def note(self, table: str) -> str | None:
        """Return the metadata note stored with a table's snapshot, if any."""
        versions = self.versions(table)
        return (
            self._folder.read_note(f"{table}/{versions[0]}/{_NOTE}")
            if versions
            else None
        )

    def draft(self, name: str) -> Self:
        """Return a view of this layer whose writes are hidden from other readers until ``publish`` is called.

        Reopening a draft by name, even after a restart, shows the writes staged so far.
        """
        view = copy.copy(self)
        view._draft = name
        return view

    def publish(self) -> None:
        """Atomically make all of this draft's writes visible."""
        self._folder.touch(f"{_PUBLISHED}/{self._draft}")

    def ensure(self, table: str, df: DataFrame) -> None:
        """Create a table from ``df`` if it does not exist."""
        if table not in self:
            self.replace(table, df)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        note: str | None = None,
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the new snapshot."""
        version = self._write(
            table, self._next_number(table), _SNAPSHOT, df, partition_by, note
        )
        return self._open_snapshot(table, version, df.schema)

    def rewrite(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with rows derived from it, preserving its metadata note."""
        return self.replace(table, df, note=self.note(table))

    def patch(
        self,
        table: str,
        key: Sequence[str],
        df: DataFrame,
        removed: DataFrame | None = None,
    ) -> None:
        """Replace all rows for each ``key`` value in ``df``, and delete rows whose key is in ``removed``.

        If a key appears in both, ``df`` takes precedence. Patches are idempotent, and an empty patch
        is not written.
        """
        changes = df.withColumn(_REMOVED, F.lit(False))
        if removed is not None:
            tombstones = removed.select(*key).withColumn(_REMOVED, F.lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if not all(part is None or part.isEmpty() for part in (removed, df)):
            self._append_patch(table, key, changes)

    def merge(self, table: str, key: Sequence[str], df: DataFrame) -> None:
        """Upsert ``df`` into a table with ``patch``, or create the table if it does not exist."""
        if table in self:
            self.patch(table, key, df)
        else:
            self.replace(table, df)

    def delete(self, table: str, keys: DataFrame) -> None:
        """Delete the rows that match a row of ``keys`` on all of its columns."""
        if not keys.isEmpty():
            self._append_patch(
                table, keys.columns, keys.withColumn(_REMOVED, F.lit(True))
            )

    def _append_patch(self, table: str, key: Sequence[str], changes: DataFrame) -> None:
        kind = "-".join([_PATCH, *key])
        if not all(
            version.endswith((_SNAPSHOT, kind)) for version in self.versions(table)
        ):
            self.rewrite(table, self[table])
        self._write_patch(table, kind, changes)

        base, patches = self._parts(table)
        sizes = [self._folder.size(f"{table}/{patch}") for patch in patches]
        if sum(sizes) >= FOLD_MIN_BYTES and sum(
            sizes
        ) >= COMPACTION_RATIO * estimate_size_bytes(base):
            self.rewrite(table, self[table])
        elif len(patches) > PATCH_MERGE_THRESHOLD:
            # Merge a patch only once later patches add up to its size, which keeps its rewrite count logarithmic.
            start = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                len(patches) - 2,
            )
            oldest = _VERSION_PATTERN.fullmatch(patches[start])
            merged_changes = _get_latest_changes(
                self._changes(table, base, patches[start:]), key
            )
            self._write_patch(
                table,
                f"since-{oldest['since'] or oldest['number']}-{kind}",
                merged_changes,
            )

    def _counts(self, table: str, version: re.Match) -> bool:
        is_visible = version["draft"] in (None, self._draft) or self._folder.has(
            f"{_PUBLISHED}/{version['draft']}"
        )
        return is_visible and self._folder.has(f"{table}/{version[0]}/{_COMPLETE}")

    def _parts(self, table: str) -> tuple[DataFrame, list[str]]:
        """Return a table's base DataFrame and patches. Snapshots are immutable, so their file listings are cached."""
        versions = self.versions(table)
        if not versions or not versions[0].endswith(_SNAPSHOT):
            return self._seed[table], versions
        cached_version, df = self._last_read.get(table, (None, None))
        if cached_version != versions[0]:
            df = self._open_snapshot(table, versions[0], self._schema(table))
        return df, versions[1:]

    def _schema(self, table: str) -> StructType | None:
        """Return a table's read schema, or None to infer it from the files."""
        return None

    def _open_snapshot(
        self, table: str, version: str, schema: StructType | None
    ) -> DataFrame:
        df = self.spark.read.load(
            self._folder.child(f"{table}/{version}"), "parquet", schema
        )
        self._last_read[table] = version, df
        return df

    def _changes(self, table: str, base: DataFrame, patches: list[str]) -> DataFrame:
        schema = (
            StructType(list(base.schema))
            .add(_REMOVED, "boolean")
            .add(_PATCH_NUMBER, "integer")
        )
        return self.spark.read.schema(schema).parquet(
            *(self._folder.child(f"{table}/{patch}") for patch in patches)
        )

    def _next_number(self, table: str) -> int:
        numbers = (name.partition("-")[0] for name in self._folder.names(table))
        return 1 + max(
            (int(number) for number in numbers if number.isdigit()), default=0
        )

    def _write_patch(self, table: str, kind: str, changes: DataFrame) -> None:
        number = self._next_number(table)
        self._write(
            table, number, kind, changes.withColumn(_PATCH_NUMBER, F.lit(number))
        )

    def _write(
        self,
        table: str,
        number: int,
        kind: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        note: str | None = None,
    ) -> str:
        version = (
            f"{number:08d}-draft-{self._draft}-{kind}"
            if self._draft
            else f"{number:08d}-{kind}"
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.partitionBy(list(partition_by)).parquet(
            self._folder.child(f"{table}/{version}")
        )
        if note is not None:
            self._folder.write_note(f"{table}/{version}/{_NOTE}", note)
        self._folder.touch(f"{table}/{version}/{_COMPLETE}")
        return version


def _parse_patch_key(patch: str) -> list[str]:
    return patch.rpartition(f"-{_PATCH}-")[2].split("-")


def _get_latest_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    recency_rank = F.rank().over(
        Window.partitionBy(*key).orderBy(F.desc(_PATCH_NUMBER))
    )
    return changes.withColumn("_age", recency_rank).where("_age = 1").drop("_age")


class Bronze(Layer):
    """The layer whose table schemas come from the model, plus any fields added in this warehouse.

    A field added to the model after a table was written is null in the older rows.
    """

    def entity(self, table: str) -> Entity:
        """Return the entity mapping that must be used to load a table."""
        added_fields = json.loads(self.note(table) or "[]")
        return ENTITIES_BY_TABLE[table].with_fields(
            [
                Field(column, path, FieldType(kind))
                for column, path, kind in added_fields
            ]
        )

    def remap(self, entity: Entity, df: DataFrame) -> DataFrame:
        """Atomically replace a table and its entity mapping."""
        added_fields = [
            astuple(field)
            for field in entity.fields
            if field not in ENTITIES_BY_TABLE[entity.table].fields
        ]
        return self.replace(entity.table, df, note=json.dumps(added_fields))

    def _schema(self, table: str) -> StructType:
        return (
            self.entity(table).schema
            if table in ENTITIES_BY_TABLE
            else BRONZE_SCHEMAS[table]
        )


@dataclass(frozen=True)
class Warehouse:
    """The storage layers under one root folder.

    ``bronze`` holds typed records and the sync state, ``silver`` the 33 relational tables, ``reports``
    the tables derived from them, and ``control`` the load reports, quarantine and streaming state.
    """

    spark: SparkSession
    path: str
    bronze: Bronze
    silver: Layer
    reports: Layer
    control: Layer

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, export: Export | None = None
    ) -> "Warehouse":
        """Open a new or existing warehouse. Its bronze tables are seeded from ``export``, or start empty.

        The export path is persisted, because until the first full load the warehouse stores only changes to it.
        """
        folder = Folder(spark, path)
        seed_path = folder.read_note(_ORIGIN_FILE)
        export = Export(spark, seed_path) if export is None else export
        if seed_path and export.path != seed_path:
            raise ValueError(f"{path} started from {seed_path}, not from {export.path}")
        if not seed_path and len(export):
            folder.write_note(_ORIGIN_FILE, export.path)
        return cls(
            spark,
            path,
            bronze=Bronze(spark, f"{path}/bronze", export),
            silver=Layer(spark, f"{path}/silver"),
            reports=Layer(spark, f"{path}/reports"),
            control=Layer(spark, f"{path}/control"),
        )

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` holds a warehouse that has been loaded or seeded from an export."""
        folder = Folder(spark, path)
        return folder.has("bronze") or folder.has(_ORIGIN_FILE)

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored alongside its output tables so that they move together."""
        return f"{self.path}/checkpoints/{stream_name}"

    def draft(self, name: str | None = None) -> "Warehouse":
        """Return a view with silver and reports staged through ``Layer.draft``. The name defaults to a new UUID."""
        name = name or uuid.uuid4().hex
        return replace(
            self, silver=self.silver.draft(name), reports=self.reports.draft(name)
        )

    def publish(self) -> None:
        """Publish a draft's silver tables, and then its reports."""
        self.silver.publish()
        self.reports.publish()

    @contextmanager
    def all_or_nothing(self) -> Iterator["Warehouse"]:
        """Yield a new draft and publish it if the ``with`` block exits without an exception."""
        draft = self.draft()
        yield draft
        draft.publish()
