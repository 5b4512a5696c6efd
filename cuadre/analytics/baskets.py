"""Market basket analysis: find products that are frequently bought together.

Pair counting is quadratic in basket size, so a single huge invoice could dominate the runtime.
Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) avoids this with exact results: a pair that shares
n baskets shares one that is not among the n - 1 largest of either product. Each product is therefore
pruned from its n - 1 largest baskets during candidate generation, and those baskets are only
probed afterwards for candidate pairs found elsewhere.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.frames import project, union_by_name
from cuadre.functions.coerce import integer_id
from cuadre.functions.rules import is_not_void
from cuadre.functions.variant import read_elements
from cuadre.operators.joins import (
    skew_aware_join,
    materialize_for_join,
    get_shuffle_partitions,
    explode_tile_pairs,
)
from cuadre.sources.scratch import materialize

# Target products per tile for pair generation. Baskets that fit in one tile are paired without a shuffle.
TILE_SIZE = 64

_PAIR_KEY = ["item_a", "item_b"]
_BASKET_ITEM_KEY = ["basket", "item"]


def find_frequent_pairs(
    invoices: DataFrame, min_support: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return product pairs that co-occur on at least ``min_support`` non-void invoices, with support and lift."""
    product_ids = F.array_distinct(
        F.array_compact(F.transform(read_elements("items", "id")["id"], integer_id))
    )
    baskets = materialize(
        project(invoices.where(is_not_void()), basket="id", items=product_ids)
    )
    baskets = baskets.withColumn("size", F.array_size("items")).where("size > 0")
    support = (
        _explode_baskets(baskets).groupBy("item").agg(F.count("*").alias("baskets"))
    )
    frequent_items = materialize_for_join(
        support.where(F.col("baskets") >= min_support)
    )

    is_large = F.col("size") > tile_size
    large_basket_items = skew_aware_join(
        _explode_baskets(baskets.where(is_large)),
        frequent_items,
        "item",
        "left_semi",
        spread_by="basket",
    )
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    )
    pruned_items = materialize(
        large_basket_items.withColumn("rank", rank)
        .where(F.col("rank") < min_support)
        .select(*_BASKET_ITEM_KEY)
    )
    retained_items = large_basket_items.join(
        pruned_items, _BASKET_ITEM_KEY, "left_anti"
    )

    pairs = _count_pairs(baskets.where(~is_large), retained_items, tile_size)
    if not pruned_items.isEmpty():
        pairs = _add_pruned_counts(
            materialize(pairs), pruned_items, retained_items.select(*_BASKET_ITEM_KEY)
        )
    return _with_lift(
        pairs.where(F.col("together") >= min_support), frequent_items, baskets.count()
    )


def _with_lift(pairs: DataFrame, support: DataFrame, basket_count: int) -> DataFrame:
    for side in "ab":
        item_col = f"item_{side}"
        pairs = skew_aware_join(
            pairs,
            support.toDF(item_col, f"baskets_{side}"),
            item_col,
            spread_by=_PAIR_KEY,
        )
    lift = (
        F.col("together")
        * float(basket_count)
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    return pairs.select(
        *_PAIR_KEY, "together", "baskets_a", "baskets_b", lift.alias("lift")
    )


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    return baskets.select("basket", "size", F.explode("items").alias("item"))


def _count_pairs(
    small_baskets: DataFrame, retained_items: DataFrame, tile_size: int
) -> DataFrame:
    """Count pair co-occurrences in small baskets and among the retained items of large baskets.

    Large baskets are split into tiles, and the tile pairs are repartitioned across all tasks.
    """
    tile = F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / tile_size))
    tiles = retained_items.groupBy("basket", tile.alias("tile")).agg(
        F.collect_list("item")
    )
    pairs = explode_tile_pairs(
        tiles.groupBy("basket").agg(F.max("tile").alias("last")),
        ["basket"],
        "last",
        "last",
    )
    for side in "ab":
        pairs = pairs.join(
            tiles.toDF("basket", f"tile_{side}", f"items_{side}"),
            ["basket", f"tile_{side}"],
        )
    repartitioned = pairs.repartition(
        get_shuffle_partitions(tiles), "basket", "tile_a", "tile_b"
    )
    return (
        union_by_name(
            [
                project(small_baskets, items_a="items", items_b="items"),
                repartitioned.select("items_a", "items_b"),
            ]
        )
        .select(F.explode("items_a").alias("item_a"), "items_b")
        .select("item_a", F.explode("items_b").alias("item_b"))
        .where("item_a < item_b")
        .groupBy(*_PAIR_KEY)
        .agg(F.count("*").alias("together"))
    )


def _add_pruned_counts(
    pairs: DataFrame, pruned_items: DataFrame, retained_items: DataFrame
) -> DataFrame:
    """Add each pair's co-occurrences from baskets where at least one of its products was pruned."""

    def probe(pruned_col: str, other_col: str, basket_items: DataFrame) -> DataFrame:
        candidates = skew_aware_join(
            pairs,
            pruned_items.toDF("basket", pruned_col),
            pruned_col,
            "inner",
            spread_by=_PAIR_KEY,
        )
        matches = skew_aware_join(
            candidates,
            basket_items.toDF("basket", other_col),
            ["basket", other_col],
            "left_semi",
            spread_by=_PAIR_KEY,
        )
        return matches.select(*_PAIR_KEY, F.lit(1).alias("together"))

    # Baskets where both products were pruned match only the first probe, which avoids double counting.
    extra_counts = [
        probe("item_a", "item_b", retained_items.unionByName(pruned_items)),
        probe("item_b", "item_a", retained_items),
    ]
    return (
        union_by_name([pairs, *extra_counts])
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("together").alias("together"))
    )
