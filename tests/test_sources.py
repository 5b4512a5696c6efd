"""Tests for the landing zone, exports, versioned layers and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cuadre.frames import literal_table
from cuadre.sources import warehouse
from cuadre.sources.export import Export
from cuadre.sources.landing import land_responses, read_responses
from cuadre.sources.scratch import materialize, get_scratch_root, spooled
from cuadre.sources.warehouse import Layer, Warehouse
from tests.compare import assert_same_rows, collect_table_contents, get_physical_plan


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(spark, str(tmp_path))


def rows(spark, *values):
    return literal_table(spark, values, "id int, label string")


def test_landing_round_trip_preserves_rows(spark, awkward_dir, tmp_path):
    responses = Export(spark, awkward_dir).responses
    land_responses(responses, str(tmp_path))
    landed_df = read_responses(spark, str(tmp_path))
    assert_same_rows(landed_df, responses)
    assert (tmp_path / "entity=invoices").is_dir()
    assert "PartitionFilters: [isnotnull(entity" in get_physical_plan(
        landed_df.where("entity = 'invoices'")
    )


def test_read_fails_on_malformed_landing_file(spark, tmp_path):
    (tmp_path / "entity=items").mkdir()
    # Synthetic truncated JSON line.
    (tmp_path / "entity=items" / "part.json").write_text('{"run_id": 1, "kind": "pa')
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        read_responses(spark, str(tmp_path)).collect()


def test_missing_table_file_reads_as_empty(spark, sample_dir):
    export = Export(spark, sample_dir)
    assert "remisiones" not in export and "usuarios" in export and len(export) == 18
    assert (
        export["remisiones"].isEmpty()
        and "cotizacion_id" in export["remisiones"].columns
    )


def test_missing_export_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Export(spark, str(tmp_path / "typo"))["pagos"]
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, str(tmp_path), Export(spark, str(tmp_path / "typo")))


def test_reopened_warehouse_uses_original_export_and_rejects_others(
    spark, sample_dir, awkward_dir, tmp_path
):
    export = Export(spark, sample_dir)
    Warehouse.open(spark, str(tmp_path), export).bronze.patch(
        "pagos", ["id"], export["pagos"].where("tipo = 'in'")
    )
    assert (
        Warehouse.open(spark, str(tmp_path)).bronze["pagos"].count()
        == export["pagos"].count()
    )
    with pytest.raises(ValueError, match="started from"):
        Warehouse.open(spark, str(tmp_path), Export(spark, awkward_dir))


def test_replace_can_read_from_its_target_table(spark, layer):
    original_df = layer.replace("t", rows(spark, (1, "a")))
    layer.replace("t", layer["t"].withColumn("label", F.lit("b")))
    assert_same_rows(original_df, [(1, "a")])
    assert_same_rows(layer["t"], [(1, "b")])


def test_failed_and_uncommitted_writes_are_ignored(spark, layer, tmp_path):
    layer.replace("t", rows(spark, (1, "a")))
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        layer.replace(
            "t",
            layer["t"].withColumn("label", F.raise_error("disk full").cast("string")),
        )
    uncommitted_path = tmp_path / "t" / "00000009-snapshot"
    rows(spark, (9, "half")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(str(uncommitted_path))
    assert_same_rows(Layer(spark, str(tmp_path))["t"], [(1, "a")])
    layer.patch("t", ["id"], rows(spark, (2, "b")))
    assert_same_rows(layer["t"], [(1, "a"), (2, "b")])


def test_latest_patch_replaces_all_rows_for_each_key(spark, layer):
    layer.replace("t", rows(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e")))
    layer.patch(
        "t",
        ["id"],
        rows(spark, (1, "x"), (5, "y")),
        removed=rows(spark, (1, None), (2, None)),
    )
    layer.patch("t", ["id"], rows(spark, (5, None), (5, "z")))
    layer.delete("t", rows(spark, (3, None)).select("id"))
    assert_same_rows(layer["t"], [(1, "x"), (4, "e"), (5, None), (5, "z")])


def test_patches_with_different_key_columns_apply_in_order(spark, layer):
    layer.replace("t", rows(spark, (1, "a"), (2, "b")))
    layer.patch("t", ["id"], rows(spark, (1, "b"), (3, "c")))
    layer.delete("t", rows(spark, (0, "b")).select("label"))
    assert_same_rows(layer["t"], [(3, "c")])


def test_small_patches_are_merged_without_rewriting_snapshot(spark, layer, tmp_path):
    layer.replace("t", rows(spark, (0, "first"), (1, "doomed")))
    layer.delete("t", rows(spark, (1, None)).select("id"))
    for i in range(100):
        layer.patch("t", ["id"], rows(spark, (2 + i % 40, str(i))))
    assert [path.name for path in tmp_path.glob("t/*snapshot")] == ["00000001-snapshot"]
    assert len(layer.versions("t")) <= 1 + warehouse.PATCH_MERGE_THRESHOLD
    assert_same_rows(
        layer["t"], [(0, "first"), *((2 + i % 40, str(i)) for i in range(60, 100))]
    )


def test_patches_are_compacted_into_snapshot_above_size_ratio(
    spark, layer, monkeypatch
):
    def generate_rows(num_rows):
        return spark.range(num_rows).selectExpr(
            "int(id) AS id", "md5(string(id)) AS label"
        )

    monkeypatch.setattr(warehouse, "FOLD_MIN_BYTES", 0)
    layer.replace("t", generate_rows(20_000), note="kept")
    layer.patch("t", ["id"], rows(spark, (-1, "new")))
    assert layer.versions("t") == ["00000001-snapshot", "00000002-patch-id"]
    layer.patch("t", ["id"], generate_rows(10_000))
    assert (
        layer.versions("t") == ["00000004-snapshot"]
        and layer.note("t") == "kept"
        and layer["t"].count() == 20_001
    )


def test_empty_patch_writes_nothing(spark, layer, tmp_path):
    layer.replace("t", rows(spark, (1, "a")))
    layer.patch("t", ["id"], rows(spark), removed=rows(spark))
    layer.delete("t", rows(spark).select("id"))
    assert [path.name for path in tmp_path.glob("t/*")] == ["00000001-snapshot"]


def test_draft_is_isolated_until_published(spark, layer):
    layer.replace("t", rows(spark, (1, "old")))
    for table in "tu":
        layer.draft("night").replace(table, rows(spark, (1, "new")))
    assert (
        collect_table_contents(layer)
        == collect_table_contents(layer.draft("other"))
        == {"t": {(1, "old"): 1}}
    )
    layer.draft("night").publish()
    assert collect_table_contents(layer) == {"t": {(1, "new"): 1}, "u": {(1, "new"): 1}}


def test_ensure_creates_table_only_once(spark, layer):
    with pytest.raises(KeyError):
        layer["t"]
    layer.ensure("t", rows(spark, (1, "a")))
    layer.ensure("t", rows(spark))
    assert list(layer) == ["t"]
    assert_same_rows(layer["t"], [(1, "a")])


def test_scratch_storage_uses_checkpoint_dir_and_is_cleaned_up(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    with spooled(spark.range(3)) as spooled_df:
        file = Path(urlparse(spooled_df.inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
