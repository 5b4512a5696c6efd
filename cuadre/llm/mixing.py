"""Mix overlapping sources to target weights using a minimum-cost flow over membership patterns.

A document may belong to several sources; that set of sources is its pattern. Documents with the same pattern
are interchangeable, so the flow network has one node per pattern and only sampling needs individual documents.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.frames import literal_table
from cuadre.llm.batches import Columns, map_groups
from cuadre.llm.corpus import deduplicate_by_id
from cuadre.operators.ordered import add_running_totals
from cuadre.sources.scratch import materialize

# Maximum number of documents past the sampling cutoff to try when filling the remaining token quota.
_MAX_TOP_UP_ATTEMPTS = 256

Source = str | None
Pattern = tuple[Source, ...]


@dataclass(frozen=True)
class MixResult:
    """Result of ``mix_sources``.

    ``documents`` contains ``doc_id``, ``sources``, ``size`` and the number of ``copies`` included in the mix.
    ``sources`` contains each ``source`` with its ``source_size``, ``target`` and allocated tokens (``routed``).
    """

    documents: DataFrame
    sources: DataFrame


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def cyclic_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign repeating weights 1, 2, 3, 1, ... to sources in code point order, with the null source last."""
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    return {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}


def mix_sources(
    docs: DataFrame,
    weights: (
        Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]
    ),
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    max_patterns: int = 100_000,
) -> MixResult:
    """Compute the number of copies of each document, given its ``doc_id``, ``sources`` array and ``size``.

    The token budget is ``share`` times the total document size, split across sources by ``weights`` (a mapping
    or a function of the source names). Documents are sampled whole, up to ``max_copies`` times, and copy counts
    within a pattern differ by at most one. Results are deterministic for a given seed, regardless of partitioning.

    Null sizes are treated as 0, and documents with size 0 or no sources are never sampled. Null is a valid source,
    and missing weights default to 0. Ties in the sampling order go to the smaller ID. Rows with a null ID are
    ignored, and the greatest row is used for duplicate IDs. Empty input produces empty output. Patterns are
    collected to the driver and broadcast, so a ValueError is raised if there are more than ``max_patterns``.
    """
    spark = docs.sparkSession
    pattern = F.array_sort(
        F.array_distinct(F.coalesce("sources", F.array()).cast("array<string>"))
    )
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    clean_docs = deduplicate_by_id(
        materialize(docs.select("doc_id", pattern.alias("sources"), size.alias("size")))
    )

    totals = (
        clean_docs.groupBy("sources")
        .agg(F.sum("size"))
        .orderBy("sources")
        .limit(max_patterns + 1)
        .collect()
    )
    if len(totals) > max_patterns:
        raise ValueError(
            f"The documents have more than {max_patterns} different sets of sources"
        )
    pattern_sizes = {tuple(sources): tokens for sources, tokens in totals}
    source_sizes = Counter()
    for sources, tokens in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(sources, tokens))

    weights = weights(list(source_sizes)) if callable(weights) else weights
    limits = {source: max_copies * tokens for source, tokens in source_sizes.items()}
    targets = compute_capped_targets(
        Fraction(share) * sum(pattern_sizes.values()), weights, limits
    )
    flow = allocate_tokens(
        pattern_sizes,
        {source: round(target) for source, target in targets.items()},
        max_copies,
    )
    flow_by_pattern = Counter()
    flow_by_source = Counter()
    for (sources, source), tokens in flow.items():
        flow_by_pattern[sources] += tokens
        flow_by_source[source] += tokens

    quotas = [
        (list(sources), *divmod(flow_by_pattern[sources], tokens or 1))
        for sources, tokens in pattern_sizes.items()
    ]
    report = [
        (source, tokens, float(targets[source]), flow_by_source[source])
        for source, tokens in source_sizes.items()
    ]
    return MixResult(
        _sample_documents(
            clean_docs,
            literal_table(
                spark, quotas, "sources array<string>, epochs long, rest long"
            ),
            seed,
        ),
        literal_table(
            spark, report, "source string, source_size long, target double, routed long"
        ),
    )


def compute_capped_targets(
    budget: Fraction, weights: Mapping[Source, float], limits: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Split ``budget`` by weight, capping each source at its limit and redistributing the excess to the others."""
    weights = {
        source: Fraction(weights[source])
        for source in limits
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(limits, Fraction(0))
    remaining_weight = sum(weights.values())
    for source in sorted(weights, key=lambda source: limits[source] / weights[source]):
        targets[source] = min(
            Fraction(limits[source]), budget * weights[source] / remaining_weight
        )
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def allocate_tokens(
    pattern_sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_copies: int
) -> dict[tuple[Pattern, Source], int]:
    """Allocate each pattern's tokens to its sources using a maximum flow with minimum repetition cost.

    Each pattern has one incoming edge per epoch over its documents, and each epoch costs more per token than
    the previous one. All other edges have zero cost, so any augmenting path from the earliest epoch with
    residual capacity has minimum cost. The flow is therefore optimal for any convex repetition cost.
    """
    flow = Counter()
    demand = dict(quotas)
    patterns_by_source = defaultdict(list)
    for pattern in pattern_sizes:
        for source in pattern:
            patterns_by_source[source].append(pattern)

    for _ in range(max_copies):
        for pattern, capacity in pattern_sizes.items():
            while capacity and (
                path := _find_augmenting_path(pattern, flow, demand, patterns_by_source)
            ):
                forward_edges, reverse_edges = path[::2], path[1::2]
                _, destination = forward_edges[0]
                tokens = min(
                    capacity,
                    demand[destination],
                    *(flow[edge] for edge in reverse_edges),
                )
                flow.update(dict.fromkeys(forward_edges, tokens))
                flow.subtract(dict.fromkeys(reverse_edges, tokens))
                demand[destination] -= tokens
                capacity -= tokens
    return dict(+flow)


def _find_augmenting_path(
    start: Pattern,
    flow: Counter,
    demand: dict[Source, int],
    patterns_by_source: Mapping[Source, list[Pattern]],
) -> list[tuple[Pattern, Source]] | None:
    """Return alternating forward and reverse edges from a source with unmet demand back to ``start``, or None.

    Sources visited by a failed search cannot be on any later augmenting path, so they are removed from ``demand``.
    """
    paths = {start: []}
    visited = set()
    queue = deque([start])
    while queue:
        pattern = queue.popleft()
        for source in (
            source for source in pattern if source in demand and source not in visited
        ):
            visited.add(source)
            path = [(pattern, source), *paths[pattern]]
            if demand[source]:
                return path
            for next_pattern in patterns_by_source[source]:
                if next_pattern not in paths and flow[next_pattern, source]:
                    paths[next_pattern] = [(next_pattern, source), *path]
                    queue.append(next_pattern)
    for source in visited:
        del demand[source]
    return None


def _sample_documents(docs: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Assign ``epochs`` copies to each document, plus one for a seeded sample of about ``rest`` tokens per pattern."""
    hashed = docs.withColumn("lot", F.xxhash64(F.lit(seed), "doc_id"))
    ranked = add_running_totals(
        hashed, ["sources"], ["lot", "doc_id"], "place", {"so_far": "size"}
    )
    ranked = materialize(
        ranked.join(F.broadcast(quotas), "sources").withColumn(
            "so_far", F.expr("bigint(so_far)")
        )
    )

    attempt = F.row_number().over(Window.partitionBy("sources").orderBy("place"))
    candidates = (
        ranked.where("so_far > rest")
        .withColumn("tried", attempt)
        .where(F.col("tried") <= _MAX_TOP_UP_ATTEMPTS)
    )
    top_up_docs = map_groups(
        candidates, ["sources"], _top_up, "doc_id long"
    ).withColumn("topped_up", F.lit(True))
    copies = F.expr(
        "IF(size = 0, 0, epochs + IF(so_far <= rest OR topped_up, 1, 0))"
    ).cast("int")
    return ranked.join(top_up_docs, "doc_id", "left").select(
        "doc_id", "sources", "size", copies.alias("copies")
    )


def _top_up(past_cut: pa.Table) -> Columns:
    """Greedily fill the remaining quota in sampling order, exceeding it only if that reduces the absolute error."""
    rows = past_cut.sort_by("place").to_pylist()
    remaining_tokens = rows[0]["rest"] - (rows[0]["so_far"] - rows[0]["size"])
    selected_ids, skipped = [], []
    for row in rows:
        if row["size"] <= remaining_tokens:
            selected_ids.append(row["doc_id"])
            remaining_tokens -= row["size"]
        else:
            skipped.append((row["size"], row["doc_id"]))
    size, doc_id = min(skipped)
    return {
        "doc_id": (
            [*selected_ids, doc_id] if size < 2 * remaining_tokens else selected_ids
        )
    }
