"""Unnest JSON arrays into flat tables.

Line numbers come from array positions, which avoids a window function and a shuffle. Each array is
parsed once, directly into structs containing only the fields its table uses. Non-array values
produce no rows, and non-object elements produce a row of nulls.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.frames import Tables, project, union_with_label, passthrough_columns
from cuadre.functions.coerce import to_number
from cuadre.functions.variant import (
    document_value,
    json_text,
    json_type,
    parse_document,
    read_json,
    struct_type,
)
from cuadre.model.children import (
    TAX_TABLES,
    VARIANT_PATHS,
    Attribute,
    ChildTable,
    TaxTable,
    UnnestedTable,
)
from cuadre.sources.splits import repartition_if_unsplittable

# Line amount fields that must be numeric in a strict build.
STRICT_AMOUNT_FIELDS = ("quantity", "price", "total")


def _get_element_types(table: UnnestedTable) -> dict[str, str]:
    """Return the types of the array element fields that a table reads, keyed by path."""
    paths = (path for attribute in table.attributes for path in attribute.paths)
    types = {path: "variant" if path in VARIANT_PATHS else "string" for path in paths}
    return (
        {"tax": f"array<{struct_type(types)}>"}
        if isinstance(table, TaxTable)
        else types
    )


@cache
def _read(attribute: Attribute) -> Column:
    return attribute.read(*(F.col(f"element.{path}") for path in attribute.paths))


def _build_attribute_columns(table: UnnestedTable) -> dict[str, Column]:
    return {attribute.column: _read(attribute) for attribute in table.attributes}


def elements(
    parent_df: DataFrame,
    child: ChildTable,
    element_type: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Explode the child's array into rows with the parent ``id``, a 1-based ``linea`` and the parsed ``element``."""
    column, _, path = child.array.partition(".")
    array = read_json(column, f"array<{element_type}>", path)
    parent_df = repartition_if_unsplittable(parent_df, "id")
    exploded_df = parent_df.select(
        "id", *carry, F.posexplode(array).alias("linea", "element")
    )
    return exploded_df.withColumn("linea", F.col("linea").cast("bigint") + 1)


def unnest(
    parent_df: DataFrame, table: ChildTable | TaxTable, carry: Sequence[str] = ()
) -> DataFrame:
    """Unnest bronze rows into a child or line-tax table, passing through the parent's ``carry`` columns."""
    if isinstance(table, TaxTable):
        return unnest_line_taxes(
            _build_child_rows(parent_df, table.lines.only(), carry, table), table, carry
        )
    return _build_child_rows(parent_df, table, carry)


def unnest_lines_with_taxes(documents_df: DataFrame, tax_table: TaxTable) -> DataFrame:
    """Unnest lines with their parsed ``tax`` array, so the line and tax tables can share a single parse."""
    return _build_child_rows(documents_df, tax_table.lines, (), tax_table)


def unnest_line_taxes(
    lines_df: DataFrame, table: TaxTable, carry: Sequence[str] = ()
) -> DataFrame:
    """Unnest the output of ``unnest_lines_with_taxes`` into a line-tax table."""
    taxes_df = lines_df.select(
        table.key, "linea", *carry, F.posexplode("tax").alias("position", "element")
    )
    return project(
        taxes_df,
        **passthrough_columns(table.key),
        item_linea="linea",
        impuesto_linea=F.col("position").cast("bigint") + 1,
        **passthrough_columns(*carry),
        **_build_attribute_columns(table),
    )


def _build_child_rows(
    parent_df: DataFrame,
    table: ChildTable,
    carry: Sequence[str],
    tax_table: TaxTable | None = None,
):
    types = _get_element_types(table) | (
        _get_element_types(tax_table) if tax_table else {}
    )
    columns = _build_attribute_columns(table) | (
        {"tax": "element.tax"} if tax_table else {}
    )
    elements_df = elements(parent_df, table, struct_type(types), carry)
    return project(
        elements_df,
        **{table.key: "id"},
        **passthrough_columns("linea", *carry),
        **columns,
    )


def find_malformed_lines(bronze: Tables) -> DataFrame:
    """Find values a non-strict build discards: non-array line data (at ``linea`` 0) and unparseable amounts."""
    line_tables = [tax_table.lines for tax_table in TAX_TABLES]
    return union_with_label(
        {
            child.parent: _find_table_line_errors(bronze[child.parent], child)
            for child in line_tables
        }
    )


def _find_table_line_errors(documents_df: DataFrame, child: ChildTable) -> DataFrame:
    column, _, path = child.array.partition(".")
    parsed_df = repartition_if_unsplittable(documents_df, "id").select(
        "id", parse_document(column).alias("document")
    )
    return project(
        parsed_df.select("id", F.inline(_build_line_error_array(column, path))),
        source_id="id",
        **passthrough_columns("linea", "field"),
        raw_text=F.when(
            ~json_type("value").isin("object", "array"), json_text("value")
        ),
    )


@cache
def _build_line_error_array(column: str, path: str) -> Column:
    """Build an array of parse errors for the lines at ``path`` in the parsed ``document`` column."""

    def build_error(line_number: Column, field: str, value: Column) -> Column:
        return F.struct(
            line_number.cast("bigint").alias("linea"),
            F.lit(field).alias("field"),
            value.alias("value"),
        )

    def is_unparseable(candidate: Column) -> Column:
        text = json_text(candidate["value"])
        return (text != "") & to_number(text).isNull()

    def find_amount_errors(line: Column, index: Column) -> Column:
        return F.filter(
            F.array(
                [
                    build_error(index + 1, name, line[name])
                    for name in STRICT_AMOUNT_FIELDS
                ]
            ),
            is_unparseable,
        )

    line_type = struct_type(dict.fromkeys(STRICT_AMOUNT_FIELDS, "variant"))
    amount_errors = F.flatten(
        F.transform(
            document_value("document", f"array<{line_type}>", path), find_amount_errors
        )
    )
    if path:
        # Purchases have several valid JSON shapes, so only top-level values are required to be arrays.
        return amount_errors
    non_array_error = F.array(build_error(F.lit(0), column, F.lit(None)))
    return F.coalesce(
        amount_errors,
        F.when(document_value("document", "string").isNotNull(), non_array_error),
    )
