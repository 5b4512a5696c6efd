"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cuadre.model.children import CHILD_TABLES, TAX_TABLES
from cuadre.model.entities import ENTITIES_BY_NAME
from cuadre.model.relations import PRIMARY_KEYS
from cuadre.operators import pages
from cuadre.plans.build import decode_lines, build_silver_table
from cuadre.queries.catalog import QUERIES
from cuadre.sources.export import Export
from cuadre.sources.scratch import materialize
from tests.compare import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def export(spark, sample_dir):
    return Export(spark, sample_dir)


def parses(result):
    return get_physical_plan(result).count(".parseJson(")


def test_silver_builds_avoid_shuffles_and_raw_payload_reads(export):
    for name in PRIMARY_KEYS:
        plan = get_physical_plan(build_silver_table(export, name))
        assert "Exchange" not in plan and "datos_originales" not in plan, name


@pytest.mark.parametrize(
    ("rows_per_group", "shuffled"), [(100_000, True), (1_000, False)]
)
def test_only_unsplittable_files_are_repartitioned(
    spark, data_root, tmp_path, rows_per_group, shuffled
):
    export_dir = tmp_path / "my export"
    export_dir.mkdir()
    quotes = pa.concat_tables(
        [pq.read_table(data_root / "sf0.1" / "cotizaciones.parquet")] * 3
    )
    pq.write_table(
        quotes, export_dir / "cotizaciones.parquet", row_group_size=rows_per_group
    )
    lines = build_silver_table(Export(spark, str(export_dir)), "cotizaciones_items")
    assert ("Exchange" in get_physical_plan(lines)) == shuffled
    assert parses(lines) == 1 and "datos_originales" not in get_physical_plan(lines)


def test_each_json_array_is_parsed_once(export):
    assert {
        parses(build_silver_table(export, table.name))
        for table in CHILD_TABLES + TAX_TABLES
    } == {1}


def test_lines_and_line_taxes_share_one_json_parse(spark, export):
    def materialize_spy(df):
        parse_counts.append(parses(df))
        return materialize(df)

    parse_counts = []
    tables = decode_lines(
        export, ["cotizaciones_items", "cotizaciones_items_impuestos"], materialize_spy
    )
    assert parse_counts + list(map(parses, tables.values())) == [1, 0, 0]
    for name, df in tables.items():
        assert_same_rows(df, build_silver_table(export, name))


@pytest.mark.parametrize(
    "operator",
    [
        pages.delivered_records,
        pages.delivered_ids,
        pages.page_summaries,
        pages.page_sizes,
    ],
)
def test_each_response_body_is_parsed_once(export, operator):
    assert parses(operator(pages.select_pages(export.responses))) == 1


@pytest.mark.parametrize(
    ("name", "json_columns"),
    [
        ("invoice_reconciliation", 2),
        ("strict_line_audit", 5),
        ("monthly_vat", 3),
        ("top_products", 2),
    ],
)
def test_filters_do_not_duplicate_json_parsing(spark, sample_dir, name, json_columns):
    assert parses(QUERIES[name](spark, sample_dir)) == json_columns


def test_page_filters_are_pushed_down_to_scan(export):
    plan = get_physical_plan(
        pages.select_pages(export.responses, [ENTITIES_BY_NAME["items"]], "full")
    )
    assert all(
        predicate in plan
        for predicate in (
            "EqualTo(kind,page)",
            "EqualTo(entity,items)",
            "EqualTo(run_mode,full)",
        )
    )


def test_report_scan_prunes_unused_columns(spark, sample_dir):
    schemas = re.findall(
        r"ReadSchema: (.*)",
        get_physical_plan(QUERIES["quotes_by_status"](spark, sample_dir)),
    )
    assert set(schemas) == {"struct<estado:string,total:decimal(28,8)>"}


def test_skewed_ids_and_months_are_reduced_before_shuffle(spark, sample_dir, export):
    assert "partial_max_by" in get_physical_plan(
        pages.get_latest_records(pages.delivered_records(export.responses))
    )
    assert "row_number(), 10, Partial" in get_physical_plan(
        QUERIES["top_products"](spark, sample_dir)
    )
