"""Line deduplication by an exact set-similarity join (PPJoin; Xiao et al., 2008), using built-in Spark functions.

Each line's words are sorted by global frequency, rarest first. Two similar lines must then share a word near the
start of both, so only short prefixes are joined. Length, positional and bitmap filters prune nearly all candidate
pairs with no false negatives, and the remaining pairs are verified by comparing their words.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.frames import project, union_by_name
from cuadre.llm.corpus import prepare_texts, workspace
from cuadre.operators.joins import fits_broadcast, skew_aware_join
from cuadre.sources.scratch import Materializer, materialize

_LINE_KEY = ["doc_id", "line_no"]
_EARLIER_LINE_KEY = ["earlier_doc_id", "earlier_line_no"]
_SKETCH_COLUMNS = [*_LINE_KEY, "size", "all_bits", "half_bits"]
# The filters lower the threshold by this much so that floating-point rounding never drops a match.
_ROUNDING_TOLERANCE = 1e-9
# Each multiple of this many words of required overlap adds one prefix token and one required prefix match.
_WORDS_PER_PREFIX_MATCH = 80
# A token packs a word's frequency level into its upper bits and this many hash bits into its lower bits.
_HASH_BITS = 48
_LEVELS_PER_DOUBLING = 256
# Tokens at or above this value have a count of at least 2 ** 11.
_FREQUENT_TOKEN_THRESHOLD = 11 * _LEVELS_PER_DOUBLING << _HASH_BITS
# Lines with more words than this get a second 64-bit word in their bitmap.
_SHORT_LINE_THRESHOLD = 56
# Lines with the same prefix ending are salted into this many partitions, then compared with their neighbours.
_CHAINS = 8
# Minimum candidate pairs for lines with the same prefix ending to form a cluster. Its earliest line is the leader.
_CLUSTER_SIZE_THRESHOLD = 4
# Maximum cluster leaders indexed per token, and nearest leaders checked per line before the full prefix join.
_LEADERS_PER_TOKEN = 16
_LEADERS_PER_LINE = 3


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, *, counter_bits: int = 17, passes: int = 2
) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line.

    Returns one row per document: ``doc_id``, the deduplicated ``text``, ``n_lines`` and the zero-based
    ``removed_lines``.

    Text is split on line feeds, and each line is treated as a set of words split on ASCII whitespace. A line is
    removed if its Jaccard similarity to an earlier input line, ordered by ``doc_id`` and then position, is greater
    than or equal to ``threshold``, even if that earlier line is itself removed.

    Word frequencies over all distinct lines are counted in ``2 ** counter_bits`` counters, which are sent to every
    task; more counters distinguish rare words better in a large vocabulary. The join runs in ``passes`` passes, each
    using a proportional share of the scratch space. Neither setting changes the result.

    Blank lines are always kept. Null text is treated as empty, and long texts and lines are not truncated. Rows with
    a null id are ignored, and for duplicate ids the greatest text is used. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    with workspace(docs.sparkSession) as spool:
        texts = prepare_texts(docs)
        filter_threshold = threshold - _ROUNDING_TOLERANCE
        sketches = spool(_build_sketches(texts, filter_threshold, counter_bits))
        # Matched lines need no more candidates, which keeps the cost linear for large near-duplicate clusters.
        matched = _verified(
            spool(_find_likely_matches(sketches, filter_threshold, spool)),
            texts,
            threshold,
            spool,
        )
        flagged = sketches.join(
            matched.withColumn("matched", F.lit(True)), _LINE_KEY, "left"
        )
        flagged = flagged if fits_broadcast(matched) else spool(flagged)
        prefix_matches = union_by_name(
            spool(_join_on_prefix_tokens(flagged, filter_threshold, pass_idx, passes))
            for pass_idx in range(passes)
        )
        candidates = (
            prefix_matches.groupBy(*_LINE_KEY, *_EARLIER_LINE_KEY, "witnesses")
            .count()
            .where("count >= witnesses")
        )
        matched = matched.union(
            _verified(
                spool(candidates.select(*_LINE_KEY, *_EARLIER_LINE_KEY)),
                texts,
                threshold,
                spool,
            )
        )
        retained_lines = sketches.join(matched, _LINE_KEY, "left_anti")
        retained_lines = materialize(
            retained_lines.groupBy("doc_id").agg(
                F.collect_list("line_no").alias("staying")
            )
        )
    return _drop_removed_lines(texts.join(retained_lines, "doc_id", "left"))


def _split_lines(text: str) -> Column:
    return F.split(text, "\n")


def _split_on_whitespace(line: Column) -> Column:
    """Split a line into words, keeping empty strings. The much slower regex is used only for lines that need it."""
    needs_regex = reduce(or_, (line.contains(char) for char in "\t\v\f\r"))
    return F.when(needs_regex, F.split(line, r"\s")).otherwise(F.split(line, " "))


def _deduplicate_lines(texts: DataFrame) -> DataFrame:
    """Return the first occurrence of each non-blank line, with the ``hashes`` of its distinct words."""
    hashes = F.transform(
        F.array_remove(_split_on_whitespace(F.col("line")), ""),
        lambda word: F.xxhash64(word),
    )
    lines = (
        texts.select(
            "doc_id", F.posexplode(_split_lines("text")).alias("line_no", "line")
        )
        .select(
            *_LINE_KEY,
            F.xxhash64("line").alias("digest"),
            F.array_distinct(hashes).alias("hashes"),
        )
        .withColumn("word_digest", F.xxhash64("hashes"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("digest", "word_digest").orderBy(*_LINE_KEY)
    )
    return (
        lines.withColumn("place", row_number)
        .where("place = 1 AND size(hashes) > 0")
        .select(*_LINE_KEY, "hashes")
    )


def _build_frequency_table(lines: DataFrame, counter_bits: int) -> Column:
    """Build a fixed-size array of each counter's log-scaled count, shifted into a token's upper bits."""
    words = lines.select(F.explode("hashes").alias("hash"))
    counts = words.groupBy(
        _counter_index(F.col("hash"), counter_bits).alias("counter")
    ).count()
    all_counters = project(
        lines.sparkSession.range(1 << counter_bits),
        counter=F.col("id").cast("int"),
        count=F.lit(1),
    )
    level = F.floor(F.log2(F.sum("count")) * _LEVELS_PER_DOUBLING).alias("level")
    levels = counts.union(all_counters).groupBy("counter").agg(level)
    # The counter index is packed in only as a sort key; the final shift discards it.
    packed_level = F.shiftleft(F.col("counter").cast("long"), 64 - _HASH_BITS) + F.col(
        "level"
    )
    sorted_entries = F.sort_array(F.collect_list(packed_level))
    return levels.agg(
        F.transform(sorted_entries, lambda entry: F.shiftleft(entry, _HASH_BITS))
    ).scalar()


def _counter_index(word_hash: Column, counter_bits: int) -> Column:
    return word_hash.bitwiseAND((1 << counter_bits) - 1).cast("int")


def _build_sketches(texts: DataFrame, threshold: float, counter_bits: int) -> DataFrame:
    """Build a sketch of each line's first occurrence: ``size`` in words, bitmap, ``prefix`` and the ``next`` token."""

    def encode_token(word_hash: Column) -> Column:
        # Coalesce makes the array elements non-nullable, which lets Spark sort them without boxing.
        frequency_bits = F.coalesce(
            F.col("rarities")[_counter_index(word_hash, counter_bits)], F.lit(0)
        )
        return frequency_bits.bitwiseOR(
            F.shiftrightunsigned(word_hash, 64 - _HASH_BITS)
        )

    def build_bitmap(bit_expr: str) -> Column:
        return F.expr(
            f"aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft({bit_expr}, int(token & 63)))"
        )

    size = F.size("tokens")
    prefix_size = (
        size - F.ceil(threshold * size) + _min_prefix_overlap(size, threshold)
    ).cast("int")
    # The counts and the sketches reuse the same shuffle, so the texts are tokenized only once.
    lines = _deduplicate_lines(texts)
    return (
        # A lambda cannot contain a subquery. Spark inlines this column into it, so the array is not copied per row.
        lines.withColumn("rarities", _build_frequency_table(lines, counter_bits))
        .select(
            *_LINE_KEY,
            F.sort_array(F.transform("hashes", encode_token)).alias("tokens"),
        )
        .select(
            *_LINE_KEY,
            size.alias("size"),
            build_bitmap("1L").alias("all_bits"),
            F.when(
                size > _SHORT_LINE_THRESHOLD, build_bitmap("shiftright(token, 6) & 1")
            ).alias("half_bits"),
            F.slice("tokens", 1, prefix_size).alias("prefix"),
            F.get("tokens", prefix_size).alias("next"),
        )
    )


def _min_prefix_overlap(size: Column, threshold: float) -> Column:
    """Return the minimum number of prefix tokens a line of ``size`` words shares with any longer matching line."""
    return 1 + F.floor(threshold * size / _WORDS_PER_PREFIX_MATCH)


def _min_overlap(threshold: float) -> Column:
    return threshold / (1 + threshold) * (F.col("size") + F.col("other_size"))


def _hamming_distance() -> Column:
    """Return the bitmap Hamming distance, a lower bound on differing tokens because each token flips one bit."""
    half_xor = F.expr("coalesce(half_bits ^ other_half_bits, 0)")
    return F.bit_count(half_xor) + F.bit_count(
        F.expr("all_bits ^ other_all_bits").bitwiseXOR(half_xor)
    )


def _is_candidate_pair(threshold: float) -> Column:
    """Check whether a pair passes the bitmap filter (Sandes et al., 2020) and the length filter."""
    sizes = F.col("size"), F.col("other_size")
    similar_length = F.least(*sizes) >= threshold * F.greatest(*sizes)
    return (
        _hamming_distance() <= sum(sizes) - 2 * _min_overlap(threshold)
    ) & similar_length


def _find_likely_matches(
    sketches: DataFrame, threshold: float, spool: Materializer
) -> DataFrame:
    """Return a few earlier candidates per line. One is likely to match if the line is in a near-duplicate cluster."""
    prefix_ends = sketches.withColumn("last", F.element_at("prefix", -1)).drop("prefix")
    adjacent_pairs = spool(_find_adjacent_candidates(prefix_ends, threshold))
    leaders = spool(_find_cluster_leaders(sketches, adjacent_pairs, spool))
    return adjacent_pairs.select(*_LINE_KEY, *_EARLIER_LINE_KEY).union(
        _find_nearest_leaders(prefix_ends, leaders, threshold)
    )


def _find_adjacent_candidates(prefix_ends: DataFrame, threshold: float) -> DataFrame:
    """Return at most one candidate per line: the previous line with the same salt and ``last`` and ``next`` tokens.

    Near-duplicates tend to differ in rare words, which sort first, so they usually share the end of the prefix.
    """
    salted_window = Window.partitionBy(
        "ending", F.pmod(F.xxhash64("doc_id"), F.lit(_CHAINS))
    ).orderBy(*_LINE_KEY)
    pairs = prefix_ends.withColumn("ending", F.xxhash64("last", "next")).select(
        "ending",
        *_SKETCH_COLUMNS,
        *(
            F.lag(name).over(salted_window).alias(f"other_{name}")
            for name in _SKETCH_COLUMNS
        ),
    )
    return _orient_pairs(pairs.where(_is_candidate_pair(threshold)), F.col("ending"))


def _find_cluster_leaders(
    sketches: DataFrame, adjacent_pairs: DataFrame, spool: Materializer
) -> DataFrame:
    """Return, per token, the cluster ``leaders`` whose prefix contains it, limited to the largest clusters."""
    clusters = adjacent_pairs.groupBy("ending").agg(
        F.min(F.struct(*_EARLIER_LINE_KEY)).alias("first"), F.count("*").alias("links")
    )
    leader_keys = (
        clusters.where(F.col("links") >= _CLUSTER_SIZE_THRESHOLD)
        .select("first.*", "links")
        .toDF(*_LINE_KEY, "links")
    )
    postings = sketches.join(spool(leader_keys), _LINE_KEY).withColumn(
        "last", F.explode("prefix")
    )
    row_number = F.row_number().over(
        Window.partitionBy("last").orderBy(F.desc("links"), *_LINE_KEY)
    )
    leader = F.struct(*(F.col(name).alias(f"other_{name}") for name in _SKETCH_COLUMNS))
    postings = postings.withColumn("place", row_number).where(
        F.col("place") <= _LEADERS_PER_TOKEN
    )
    return postings.groupBy("last").agg(F.collect_list(leader).alias("leaders"))


def _find_nearest_leaders(
    prefix_ends: DataFrame, leaders: DataFrame, threshold: float
) -> DataFrame:
    """Join each line to earlier leaders on its last prefix token and keep the nearest few by Hamming distance.

    The more heavily a copy is edited, the earlier its prefix ends in the original's token order. Its adjacent
    candidate is therefore edited just as heavily and often too different to match, but less edited copies also
    have that token in their prefix.
    """
    joined = skew_aware_join(
        prefix_ends, leaders, "last", "inner", spread_by=_LINE_KEY
    ).select(*_SKETCH_COLUMNS, F.inline("leaders"))
    candidates = _orient_pairs(
        joined.where(_other_is_earlier() & _is_candidate_pair(threshold)),
        _hamming_distance().alias("bits"),
    )
    row_number = F.row_number().over(
        Window.partitionBy(*_LINE_KEY).orderBy("bits", *_EARLIER_LINE_KEY)
    )
    return (
        candidates.withColumn("place", row_number)
        .where(F.col("place") <= _LEADERS_PER_LINE)
        .select(*_LINE_KEY, *_EARLIER_LINE_KEY)
    )


def _join_on_prefix_tokens(
    lines: DataFrame, threshold: float, pass_idx: int, passes: int
) -> DataFrame:
    """Return one row per candidate pair and shared prefix token in this pass.

    Pairs whose later line is already matched are skipped. The indexed (``other_*``) line is the smaller of the two.
    It must share a larger fraction of its words, so a shorter prefix is sufficient.
    """
    exploded = lines.fillna(False, ["matched"]).select(
        "*", F.posexplode("prefix").alias("position", "token")
    )
    postings = exploded.drop("prefix", "next").where(
        F.col("token") % passes == pass_idx
    )
    size = F.col("size")
    is_matched = F.col("matched")
    token = F.col("token")
    max_unshared_tokens = size * (1 - threshold) / (1 + threshold)
    index = postings.where(
        F.col("position")
        <= max_unshared_tokens + _min_prefix_overlap(size, threshold) - 1
    )
    # Matched lines would join each other quadratically on a frequent token, so they probe with its bitwise
    # complement, which is never a valid token. Keeping a single numeric join key lets Spark use radix sort.
    is_frequent = token >= _FREQUENT_TOKEN_THRESHOLD
    complement_key = F.bitwise_not(token)
    join_keys = F.when(
        is_frequent & ~is_matched, F.array(token, complement_key)
    ).otherwise(F.array(token))
    index = index.withColumn("token", F.explode(join_keys))
    index = index.toDF(
        *(name if name == "token" else f"other_{name}" for name in index.columns)
    )
    probes = postings.withColumn(
        "token", F.when(is_frequent & is_matched, complement_key).otherwise(token)
    )

    required_matches = _min_prefix_overlap(F.col("other_size"), threshold)
    # Positional filter: starting at one of the first shared tokens, both lines must have enough tokens remaining.
    max_overlap = (
        required_matches
        - 1
        + F.expr("least(size - position, other_size - other_position)")
    )
    other_is_smaller = F.expr("other_size < size") | (
        F.expr("other_size = size") & _other_is_earlier()
    )
    later_is_unmatched = ~F.when(_other_is_earlier(), is_matched).otherwise(
        F.col("other_matched")
    )
    # Adaptive query execution splits any partition that is still skewed by a hot token.
    candidates = probes.join(index.hint("merge"), "token").where(
        _is_candidate_pair(threshold)
        & other_is_smaller
        & (max_overlap >= _min_overlap(threshold))
        & later_is_unmatched
    )
    return _orient_pairs(candidates, required_matches.alias("witnesses"))


def _other_is_earlier() -> Column:
    return F.expr(
        "other_doc_id < doc_id OR (other_doc_id = doc_id AND other_line_no < line_no)"
    )


def _orient_pairs(pairs: DataFrame, *extra_cols: Column) -> DataFrame:
    line_key = F.struct(*_LINE_KEY)
    other_key = F.struct(*(F.col(f"other_{name}").alias(name) for name in _LINE_KEY))
    key_cols = [
        key[name]
        for key in (F.greatest(line_key, other_key), F.least(line_key, other_key))
        for name in _LINE_KEY
    ]
    return pairs.select(
        *(
            key.alias(name)
            for key, name in zip(key_cols, _LINE_KEY + _EARLIER_LINE_KEY)
        ),
        *extra_cols,
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, threshold: float, spool: Materializer
) -> DataFrame:
    """Return the keys of the later lines in pairs whose exact Jaccard similarity is at least ``threshold``."""
    line_keys = pairs.select(*_LINE_KEY).union(pairs.select(*_EARLIER_LINE_KEY))
    line_keys = line_keys.groupBy("doc_id").agg(
        F.collect_set("line_no").alias("wanted")
    )
    lines = texts.join(line_keys, "doc_id").select(
        "doc_id", "wanted", _split_lines("text").alias("lines")
    )
    lines = lines.withColumn("line_no", F.explode("wanted"))
    words = F.array_remove(
        F.array_distinct(_split_on_whitespace(F.expr("lines[line_no]"))), ""
    )
    lines = spool(lines.select(*_LINE_KEY, words.alias("words")))

    pairs = skew_aware_join(
        pairs,
        lines.toDF(*_EARLIER_LINE_KEY, "earlier_words"),
        _EARLIER_LINE_KEY,
        "inner",
        spread_by=_LINE_KEY,
    ).join(lines, _LINE_KEY)
    pairs = pairs.withColumn(
        "overlap", F.size(F.array_intersect("words", "earlier_words"))
    )
    similarity = F.expr("overlap / (size(words) + size(earlier_words) - overlap)")
    max_similarities = pairs.groupBy(*_LINE_KEY).agg(
        F.max(similarity).alias("similarity")
    )
    return spool(
        max_similarities.where(F.col("similarity") >= threshold).select(*_LINE_KEY)
    )


def _drop_removed_lines(texts: DataFrame) -> DataFrame:
    lines = F.col("lines")
    line_numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    removal_candidates = F.array_except(line_numbers, F.coalesce("staying", F.array()))
    removed = F.filter(removal_candidates, lambda line_no: lines[line_no].rlike(r"\S"))
    return project(
        texts.withColumn("lines", _split_lines("text")).withColumn("removed", removed),
        doc_id="doc_id",
        text=F.array_join(
            F.transform(
                F.array_except(line_numbers, "removed"), lambda line_no: lines[line_no]
            ),
            "\n",
        ),
        n_lines=F.size("lines"),
        removed_lines="removed",
    )
