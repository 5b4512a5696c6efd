"""Validate paginated listings and select the records eligible for a batch load.

A *listing* is the set of pages for one run and entity. Pagination ends at the first short page: pages up to
and including it are *kept*, and later ones are rejected as ``stray``. Any error in a kept page fails the
listing, and a failed listing loads nothing. Records with an id in the kept pages of a valid listing are *accepted*.

A listing can have millions of pages, so this module avoids sorts and window functions: statuses are plain
aggregates that are joined back to the pages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.frames import project, union_by_name, passthrough_columns
from cuadre.functions.variant import is_object, json_text
from cuadre.operators.joins import skew_aware_join, materialize_for_join
from cuadre.operators.pages import (
    LISTING_KEY,
    PAGE_KEY,
    PAGE_SIZE,
    delivered_ids,
    delivered_records,
    has_bad_date,
    page_summaries,
    unreadable_pages,
    explode_records,
)
from cuadre.sources.scratch import Materializer, materialize

STATUS_OK = "ok"
# Errors that fail a listing, most severe first.
ERROR_STATUSES = ("http_error", "bad_body", "not_object", "bad_date")


def _first_offset(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("start_offset")))


def _end_offset() -> Column:
    return _first_offset(F.col("records") < PAGE_SIZE).alias("end_offset")


def _is_within_listing(offset_column: str = "start_offset") -> Column:
    return F.col(offset_column) <= F.coalesce("end_offset", offset_column)


def _join_listings(pages: DataFrame, listings: DataFrame) -> DataFrame:
    return skew_aware_join(
        pages, listings, LISTING_KEY, "inner", spread_by="start_offset"
    )


def get_listing_statuses(summaries_df: DataFrame) -> DataFrame:
    """Return each listing's ``end_offset`` and ``status``: the most severe error in its kept pages, or ok."""
    offsets_df = summaries_df.groupBy(*LISTING_KEY).agg(
        _end_offset(),
        *(
            _first_offset(F.col("fault") == error).alias(error)
            for error in ERROR_STATUSES
        ),
    )
    status = F.coalesce(
        *(F.when(_is_within_listing(error), error) for error in ERROR_STATUSES),
        F.lit(STATUS_OK),
    )
    return materialize_for_join(
        offsets_df.select(*LISTING_KEY, "end_offset", status.alias("status"))
    )


def build_listing_report(pages: DataFrame) -> DataFrame:
    """Report each listing's status, page and record counts, and the latest ``fetched_at`` of its kept pages."""
    summaries_df = materialize(page_summaries(pages).distinct())
    is_kept = _is_within_listing()
    accepted_count = F.when(
        is_kept & (F.col("status") == STATUS_OK), F.col("delivered")
    ).otherwise(0)
    return (
        _join_listings(summaries_df, get_listing_statuses(summaries_df))
        .groupBy(*LISTING_KEY, "end_offset", "status")
        .agg(
            F.count("*").alias("pages"),
            F.count_if(is_kept).alias("kept_pages"),
            F.sum(accepted_count).alias("accepted"),
            F.max(F.when(is_kept, F.col("fetched_at"))).alias("fetched_at"),
        )
    )


def get_accepted_records(
    pages: DataFrame, listings: DataFrame | None = None
) -> DataFrame:
    """Return the accepted rows of ``explode_records``. Pass ``listings`` to reuse precomputed statuses."""
    if listings is None:
        listings = get_listing_statuses(page_summaries(pages))
    valid_listings_df = listings.where(F.col("status") == STATUS_OK).select(
        *LISTING_KEY, "end_offset"
    )
    return delivered_records(
        _join_listings(pages, valid_listings_df).where(_is_within_listing())
    )


def get_rejections(pages: DataFrame) -> DataFrame:
    """Return unreadable pages (at ``record_pos`` 0) and rejected records, with their ``reason`` and ``raw`` text."""
    pages_with_status_df = _join_listings(
        pages, get_listing_statuses(page_summaries(pages))
    )
    reason = (
        F.when(~_is_within_listing(), "stray")
        .when(~is_object("record"), "not_object")
        .when(F.isnull("id"), "no_id")
        .when(
            F.col("status") != STATUS_OK,
            F.when(
                has_bad_date(lambda path: json_text("record", path)), "bad_date"
            ).otherwise("broken_listing"),
        )
    )
    records_df = project(
        explode_records(pages_with_status_df, carry=["end_offset", "status"]),
        **passthrough_columns(*PAGE_KEY, "record_pos", "id"),
        reason=reason,
        raw=F.to_json("record"),
    )
    rejected_pages_df = project(
        unreadable_pages(pages),
        **passthrough_columns(*PAGE_KEY),
        record_pos=F.lit(0),
        reason=F.lit("unreadable_page"),
        raw="body",
    )
    return union_by_name(
        [records_df.where("reason IS NOT NULL"), rejected_pages_df]
    ).distinct()


def find_duplicate_ids(pages: DataFrame) -> DataFrame:
    """Return the ids that appear more than once in a listing, with their counts and page offset range."""
    id_counts_df = (
        delivered_ids(pages).groupBy(*PAGE_KEY, "id").agg(F.count("*").alias("on_page"))
    )
    return (
        id_counts_df.groupBy(*LISTING_KEY, "id")
        .agg(
            F.sum("on_page").alias("copies"),
            F.count("*").alias("pages"),
            F.min("start_offset").alias("first_offset"),
            F.max("start_offset").alias("last_offset"),
            (F.max("on_page") > 1).alias("same_page"),
        )
        .where("copies > 1")
    )


def listing_progress(page_sizes_df: DataFrame, materializer: Materializer) -> DataFrame:
    """Classify each listing as complete, failed or waiting for pages, given deduplicated ``page_sizes`` rows."""
    end_offsets_df = materialize_for_join(
        page_sizes_df.groupBy(*LISTING_KEY).agg(_end_offset()), materializer
    )
    offset = F.col("start_offset")
    expected_pages = F.max(
        F.when(offset >= 0, F.expr(f"start_offset DIV {PAGE_SIZE} + 1")).otherwise(0)
    )
    received_pages = F.count_if((offset >= 0) & (offset % PAGE_SIZE == 0))
    metrics_df = (
        _join_listings(page_sizes_df, end_offsets_df)
        .where(_is_within_listing())
        .groupBy(*LISTING_KEY, "end_offset")
        .agg(
            F.count("*").alias("kept_pages"),
            F.sum("records").alias("records"),
            (expected_pages - received_pages).alias("missing_pages"),
            F.bool_and("readable").alias("readable"),
        )
    )
    state = (
        F.when(~F.col("readable"), "failed")
        .when(F.isnotnull("end_offset") & (F.col("missing_pages") == 0), "complete")
        .otherwise("waiting")
    )
    return metrics_df.withColumn("state", state).drop("readable")
