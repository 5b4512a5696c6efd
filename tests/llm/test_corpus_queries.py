"""Tests for the predefined corpus queries and the corpus pipeline, on sample and empty tables."""

import hashlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cuadre.llm import queries
from cuadre.session import map_concurrently
from cuadre.sources.scratch import materialize
from tests.compare import assert_same_rows, collect_rows
from tests.llm.brute_force import strip_repeated_spans
from tests.llm.corpora import by_id, documents, replace_random_words, generate_text

TABLES = ("documents", "labels", "embeddings")
SCHEMAS = {
    queries.near_duplicate_classes: "doc_id:bigint,class_id:bigint,class_size:bigint,kept:boolean",
    queries.deduplicated_lines: "doc_id:bigint,text:string,n_lines:int,removed_lines:array<int>,n_removed:int",
    queries.embedding_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.language_predictions: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.exact_duplicate_groups: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.packed_pieces: (
        "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint"
    ),
    queries.source_mix: (
        "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,source:string,copies:int"
    ),
    queries.repeated_span_summary: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.secret_findings: (
        "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,"
        "base_sha256:string,spans:string,values_sha256:string"
    ),
    corpus_pipeline.run: (
        "doc_id:bigint,piece:int,start:bigint,length:bigint,ids:binary,sequence_id:bigint,offset:bigint"
    ),
}


@pytest.fixture(scope="module")
def database(sample_dir):
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    return connection


def test_empty_input_returns_no_rows_with_expected_schema(spark, sample_dir, tmp_path):
    for table in TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )

    def run_query(query):
        result_df = query(spark.newSession(), str(tmp_path))
        return result_df.schema.simpleString(), result_df.collect()

    expected = {query: (f"struct<{columns}>", []) for query, columns in SCHEMAS.items()}
    assert map_concurrently(spark, run_query, SCHEMAS) == expected


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_groups, queries.embedding_neighbours]
)
def test_query_matches_equivalent_sql(spark, sample_dir, database, query):
    assert_same_rows(
        query(spark, sample_dir), database.sql(queries.equivalent_sql(query)).fetchall()
    )


def test_held_out_language_predictions_are_accurate_and_calibrated(
    spark, sample_dir, database
):
    database.register(
        "predictions", queries.language_predictions(spark, sample_dir).toArrow()
    )
    metrics_sql = "count(*), avg((lang = lang_pred)::INT), avg(score)"
    metrics = database.sql(
        f"SELECT {metrics_sql} FROM predictions JOIN documents USING (doc_id) WHERE held_out"
    )
    [(count, accuracy, confidence)] = metrics.fetchall()
    assert (
        count > 250
        and accuracy > 0.98
        and confidence == pytest.approx(accuracy, abs=0.03)
    )


def test_held_out_quality_recall_is_high_for_both_labels(spark, sample_dir, database):
    database.register("scores", queries.quality_scores(spark, sample_dir).toArrow())
    held_out_sql = "scores JOIN labels USING (doc_id) WHERE held_out"
    recall_sql = (
        f"SELECT avg((predicted = quality)::INT) FROM {held_out_sql} GROUP BY quality"
    )
    assert [recall > 0.85 for (recall,) in database.sql(recall_sql).fetchall()] == [
        True,
        True,
    ]


def test_span_summary_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    texts = by_id(collect_rows(pq.read_table(data_dir / "documents.parquet")))
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, num_bytes, spans, retained_bytes in strip_repeated_spans(texts)
    ]
    assert_same_rows(queries.repeated_span_summary(spark, str(data_dir)), expected)


def test_each_pipeline_stage_processes_previous_stage_output(spark, draw):
    clean_rows = [
        (n, generate_text(draw, 120, lang), lang, "aabc"[n % 4])
        for n, lang in enumerate(["en", "es", "es"] * 16)
    ]
    clean_rows += [(50, generate_text(draw, 2500), None, None)]
    non_alphabetic_rows = [
        (60, None, "en", "a"),
        (61, "", "en", "a"),
        (62, "12 34", None, None),
    ]
    exact_duplicates = [
        (70, clean_rows[0][1], "en", "b"),
        (71, clean_rows[1][1].replace(" ", "\n "), "es", "a"),
    ]
    near_duplicates = [
        (80, replace_random_words(draw, clean_rows[2][1], 1), "es", "a"),
        (81, replace_random_words(draw, clean_rows[3][1], 2), "en", None),
    ]
    rows = [
        *clean_rows,
        *non_alphabetic_rows,
        *exact_duplicates,
        *near_duplicates,
        clean_rows[5],
        (None, generate_text(draw, 50), "en", "a"),
    ]
    docs_df = documents(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    docs_df = docs_df.selectExpr("*", "map('a', 1) AS `odd.name`")

    outputs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], "")))
    _, *filtered_dfs, mixed_df, packed_df = outputs
    for filtered_df, expected in zip(
        filtered_dfs,
        (
            clean_rows + exact_duplicates + near_duplicates,
            clean_rows + near_duplicates,
            clean_rows,
        ),
        strict=True,
    ):
        assert filtered_df.dtypes == docs_df.dtypes
        assert_same_rows(filtered_df.select(docs_df.columns[:4]), expected)

    copy_counts = Counter(collect_rows(mixed_df.select(docs_df.columns[:4])))
    assert (
        mixed_df.dtypes == docs_df.dtypes
        and set(copy_counts) < set(clean_rows)
        and max(copy_counts.values()) == 3
    )
    assert_same_rows(
        packed_df.where("piece = 0").select("doc_id"), mixed_df.select("doc_id")
    )
    assert packed_df.where("offset + length > 2048").isEmpty()
