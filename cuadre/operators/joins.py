"""Skew-aware joins for data where one key, such as the walk-in client, holds a large share of the rows."""

from collections import defaultdict
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.frames import estimate_size_bytes
from cuadre.sources.scratch import Materializer, materialize

# Hot keys are split into salt buckets this many times smaller than an average partition, so they distribute evenly.
SALT_BUCKETS_PER_PARTITION = 16

_DIGEST = "_digest"
_SLICES = "_slices"
_SALT = "_salt"


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether Spark's size estimate, based on the input files, is within the broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def materialize_for_join(
    rows: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Materialize ``rows`` to give the join planner an accurate size, unless it can already be broadcast.

    Spark estimates an aggregate to be about as large as its input. Materializing one that is usually tiny
    avoids shuffling the other side of the join.
    """
    return rows if fits_broadcast(rows) else materializer(rows)


def skew_aware_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str | Sequence[str],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``fact_df`` to ``dim_df`` on columns of the same name and type (left, inner, left_semi or left_anti).

    A dimension within the broadcast threshold is broadcast. Otherwise rows are counted per join key to
    detect hot keys, including null. Fact rows with a hot key are salted by the hash of ``spread_by``, and
    only the matching dimension rows are replicated, once per salt bucket. The salt depends only on row
    content, so partitioning is deterministic across task retries.

    If a ``count`` of fact rows per repeated key is already available, pass it as ``counts`` to skip that scan.
    """
    on = _as_list(on)
    if fits_broadcast(dim_df):
        return fact_df.join(F.broadcast(dim_df), on, how)
    hot_keys = (
        find_hot_keys(fact_df, on)
        if counts is None
        else _collect_hot_keys(counts.withColumn(_DIGEST, F.xxhash64(*on)))
    )
    return _salted_join(fact_df, dim_df, on, how, _as_list(spread_by), hot_keys)


def join_dimensions(
    fact_df: DataFrame, dim_dfs: Sequence[DataFrame], *, spread_by: str | Sequence[str]
) -> DataFrame:
    """Apply a skew-aware left join to each dimension in turn, on the columns it shares with the current result.

    Hot keys are detected once per join key, directly on ``fact_df`` when it has the key columns, to avoid
    running a join just for counting.
    """
    get_fact_hot_keys = cache(lambda *on: find_hot_keys(fact_df, on))
    joined_df = fact_df
    for dim_df in dim_dfs:
        on = [column for column in dim_df.columns if column in joined_df.columns]
        if fits_broadcast(dim_df):
            joined_df = joined_df.join(F.broadcast(dim_df), on, "left")
            continue
        hot_keys = (
            get_fact_hot_keys(*on)
            if set(on) <= set(fact_df.columns)
            else find_hot_keys(joined_df, on)
        )
        joined_df = _salted_join(
            joined_df, dim_df, on, "left", _as_list(spread_by), hot_keys
        )
    return joined_df


def anti_join_keys(
    df: DataFrame, keys_df: DataFrame, materializer: Materializer
) -> DataFrame:
    """Anti-join a wide ``df`` against the distinct keys in ``keys_df``, whose columns form the join key.

    A plain anti-join shuffles the whole table once the keys are too large to broadcast. Instead, only the key
    columns are compared first, and the table is then joined to the smaller set: the few unmatched keys left
    by a full listing, or the few keys matched by a batch of mostly new rows.
    """
    key_columns = keys_df.columns
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), key_columns, "left_anti")
    flagged_df = materializer(
        df.select(*key_columns).join(
            keys_df.withColumn("hit", F.lit(True)), key_columns, "left"
        )
    )
    match_count, row_count = flagged_df.agg(F.count("hit"), F.count("*")).first()
    if match_count in (0, row_count):
        return df.limit(0) if match_count else df
    key_filter, how = (
        ("hit", "left_anti")
        if 2 * match_count < row_count
        else ("hit IS NULL", "left_semi")
    )
    return df.join(
        materializer(flagged_df.where(key_filter).select(*key_columns)),
        key_columns,
        how,
    )


def explode_tile_pairs(
    groups_df: DataFrame, key_columns: Sequence[str], max_tile_a: str, max_tile_b: str
) -> DataFrame:
    """Explode each row into all pairs of ``tile_a`` (0 to ``max_tile_a``) and ``tile_b`` (0 to ``max_tile_b``).

    Rows are repartitioned between the two explodes, so no single task generates all the pairs of a large group.
    """
    exploded_df = groups_df.withColumn(
        "tile_a", F.explode(F.sequence(F.lit(0), max_tile_a))
    )
    repartitioned_df = exploded_df.repartition(
        get_shuffle_partitions(groups_df), *key_columns, "tile_a"
    )
    return repartitioned_df.withColumn(
        "tile_b", F.explode(F.sequence(F.lit(0), max_tile_b))
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(rows: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Map the ``xxhash64`` of each key that exceeds one salt bucket to the number of buckets it needs.

    A bucket holds a fixed fraction of all rows, so the number of shuffle partitions bounds the result size.
    """
    return _collect_hot_keys(rows.groupBy(F.xxhash64(*on).alias(_DIGEST)).count())


def _collect_hot_keys(counts: DataFrame) -> dict[int, int]:
    rows_per_bucket = counts.agg(
        F.ceil(
            F.sum("count")
            / (get_shuffle_partitions(counts) * SALT_BUCKETS_PER_PARTITION)
        )
    ).scalar()
    bucket_counts_df = counts.select(
        _DIGEST, F.ceil(F.col("count") / rows_per_bucket).alias(_SLICES)
    )
    return dict(bucket_counts_df.where(F.col(_SLICES) > 1).collect())


def _salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: list[str],
    how: str,
    spread_by: list[str],
    hot_keys: dict[int, int],
) -> DataFrame:
    if not hot_keys:
        return fact_df.join(dim_df, on, how)
    num_buckets = _slices(on, hot_keys)
    salted_fact_df = fact_df.withColumn(
        _SALT, F.pmod(F.xxhash64(*spread_by), num_buckets)
    )
    replicated_dim_df = dim_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_fact_df.join(replicated_dim_df, [*on, _SALT], how).drop(_SALT)


def _slices(on: list[str], hot_keys: dict[int, int]) -> Column:
    """Return a row's salt bucket count, rounded up to a power of two so a few hash sets cover all hot keys."""
    hashes_by_tier = defaultdict(list)
    for key_hash, num_buckets in hot_keys.items():
        hashes_by_tier[1 << (num_buckets - 1).bit_length()].append(f"{key_hash}L")
    key_sql = ", ".join(f"`{column}`" for column in on)
    cases = (
        f"WHEN xxhash64({key_sql}) IN ({', '.join(hashes)}) THEN {num_buckets}L"
        for num_buckets, hashes in hashes_by_tier.items()
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE 1L END")


def _as_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
