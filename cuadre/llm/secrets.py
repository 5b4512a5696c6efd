"""Secret scanning that links related credential parts by proximity, using only built-in Spark functions."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.llm.corpus import prepare_texts
from cuadre.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
BREAK = "break"


@dataclass(frozen=True)
class DetectionRule:
    """A regex and the role of its matches.

    A match is valid if its trailing capture ``group`` has at least ``min_length`` characters.
    """

    name: str
    role: str
    pattern: str
    strong: bool = False
    group: int = 0
    min_length: int = 0


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_KEYWORD_PREFIX = r"(?i)(?<![a-z])"

DETECTION_RULES = (
    DetectionRule(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        True,
        2,
        6,
    ),
    DetectionRule("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", True),
    DetectionRule("hex", SECRET, r"[0-9a-f]{24,}", True),
    DetectionRule(
        "weak_secret",
        SECRET,
        rf"""{_KEYWORD_PREFIX}(?:pass(?:word|wd|phrase)?|pwd|pin|key){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}""",
    ),
    # Typical cloud secret access key: 40 base64 characters with mixed case and at least one digit.
    DetectionRule(
        "bare_key",
        SECRET,
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=]))"
        r"(?=.{0,39}[a-z])(?=.{0,39}[A-Z])(?=.{0,39}[0-9]).{40}",
    ),
    DetectionRule(
        "account",
        IDENTIFIER,
        rf"{_KEYWORD_PREFIX}(?:user(?:_?name)?|login|(?:user|client|app|account|key)_?s?id){_ASSIGNMENT_PATTERN}[\w.@-]{{2,}}",
    ),
    DetectionRule(
        "endpoint",
        ENDPOINT,
        rf"""{_KEYWORD_PREFIX}(?:[a-z][a-z0-9+]{{1,15}}://[^\s"'<>]+|(?:host(?:name)?|server){_ASSIGNMENT_PATTERN}[\w.:/-]{{3,}})""",
    ),
    # A blank line or an INI section header starts a new scope.
    DetectionRule("scope", BREAK, r"\n[\x20\t\r]*+(?:\n|\[[^\]\n]{1,80}\])"),
)


def find_secrets(docs: DataFrame, reach: int = 256) -> DataFrame:
    """Scan documents for credentials and return one row per finding.

    Output columns: ``doc_id``, ``kind``, ``role``, ``start``, ``value_start``, ``end``, ``strong``, ``linked``.

    Each span covers a full match, leftmost and non-overlapping within its kind. Offsets are zero-based code points
    with an exclusive end. To mask an ``assign`` value but keep its name, begin at ``value_start``. Spans of
    different kinds may overlap or coincide. A finding is ``linked`` if a complementary one is in the same scope
    and within ``reach`` characters: secrets link to identifiers and endpoints, and vice versa. Strong matches are
    always reported, weak ones only when linked.

    Null texts, empty texts and empty input produce no findings. Long texts are scanned in full, in linear time.
    Rows with a null id are ignored, and for duplicate ids the greatest text is used.
    """
    parts = materialize(_parts(prepare_texts(docs)))
    linked = _find_linked_parts(parts, reach).withColumn("linked", F.lit(True))
    candidates = parts.join(linked, ["doc_id", "kind", "start"], "left").fillna(
        False, ["linked"]
    )
    findings = candidates.where("strong OR linked")
    return findings.select(
        "doc_id", "kind", "role", "start", "value_start", "end", "strong", "linked"
    )


def _parts(texts: DataFrame) -> DataFrame:
    """Extract all candidate credential parts with their offsets and scope."""
    # A text with no strong match and no secret has no findings, so most texts can skip the remaining patterns.
    prefilter = reduce(
        or_,
        (
            F.col("text").rlike(rule.pattern)
            for rule in DETECTION_RULES
            if rule.strong or rule.role == SECRET
        ),
    )
    matches = texts.where(prefilter).select(
        "doc_id", F.inline(F.concat(*map(_extract_matches, DETECTION_RULES)))
    )

    rule_window = (
        Window.partitionBy("doc_id", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    is_redundant_secret = (
        (F.col("role") == SECRET)
        & ~F.col("strong")
        & (F.col("start") < F.col("covered_to"))
    )
    return (
        matches.repartition("doc_id")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(rule_window))
        .withColumns(
            {
                "start": F.col("end") - F.col("length"),
                "value_start": F.col("end") - F.col("value_length"),
            }
        )
        .where("value_length >= min_length")
        .withColumn("scope", F.count_if(F.col("role") == BREAK).over(doc_window))
        .withColumn(
            "covered_to",
            F.max(F.when(F.col("strong"), F.col("end")).otherwise(0)).over(doc_window),
        )
        .where((F.col("role") != BREAK) & ~is_redundant_secret)
        .select(
            "doc_id", "scope", "kind", "role", "strong", "start", "value_start", "end"
        )
    )


def _extract_matches(kind: DetectionRule) -> Column:
    """Return an array of a rule's matches, each with the gap in characters since the previous match."""
    pattern = F.lit(kind.pattern)
    segments = F.arrays_zip(
        F.split("text", pattern).alias("before"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, kind.group).alias("value"),
    )
    return F.transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()),
        lambda segment, index: F.struct(
            F.lit(kind.name).alias("kind"),
            F.lit(kind.role).alias("role"),
            F.lit(kind.strong).alias("strong"),
            index.alias("number"),
            F.length(segment["before"]).alias("gap"),
            F.length(segment["match"]).alias("length"),
            F.length(segment["value"]).alias("value_length"),
            F.lit(kind.min_length).alias("min_length"),
        ),
    )


def _find_linked_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Return parts that have a complementary part within ``reach`` characters in the same scope.

    The range join is binned, so each part is compared only with nearby parts.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(start / (reach + 1)), F.floor(end / (reach + 1)))
        ).alias("cell")

    is_secret = F.col("role") == SECRET
    low = F.col("start") - reach
    high = F.col("end") + reach
    binned_parts = parts.select(
        "*", is_secret.alias("is_secret"), explode_bins(F.col("start"), F.col("end"))
    ).alias("part")
    binned_ranges = parts.select(
        "doc_id",
        "scope",
        (~is_secret).alias("is_secret"),
        explode_bins(low, high),
        low.alias("low"),
        high.alias("high"),
    ).alias("other")
    key_conditions = [
        F.col(f"part.{key}") == F.col(f"other.{key}")
        for key in ("doc_id", "scope", "is_secret", "cell")
    ]
    range_condition = F.expr("part.start <= other.high AND part.end >= other.low")
    return (
        binned_parts.join(
            binned_ranges, [*key_conditions, range_condition], "left_semi"
        )
        .select("doc_id", "kind", "start")
        .distinct()
    )
