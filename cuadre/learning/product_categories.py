"""Product category classification from the words in product names and descriptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.frames import project, passthrough_columns
from cuadre.operators.joins import skew_aware_join, materialize_for_join

# Descriptions are mostly order notes, so their words get a lower weight than those in the name.
FIELD_WEIGHTS = {"nombre": 1.0, "descripcion": 0.25}
# Pseudocount of occurrences outside a word's top category, which prevents overconfidence in rare words.
SMOOTHING = 1.5

_WORD = r"[\p{L}\p{M}\p{N}]+"


def label_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each product's text fields and ``categoria_id``, which is null if not found in ``categories``."""
    category_lookup = project(categories, categoria_id="id", label="id")
    joined = skew_aware_join(products, category_lookup, "categoria_id", spread_by="id")
    return project(
        joined,
        source_id="id",
        **passthrough_columns(*FIELD_WEIGHTS),
        categoria_id="label",
    )


def suggest_categories(training: DataFrame, products: DataFrame) -> DataFrame:
    """Train on the labeled rows of ``training`` and return a ``predicted_id`` for each row of ``products``.

    Each word votes for its most frequent category, weighted by its squared smoothed precision, similar to
    a decision list (Yarowsky, 1994). Products with no known words fall back to the most common category.
    """
    training = training.where("categoria_id IS NOT NULL")
    word_counts = (
        _tokenize_products(training)
        .groupBy("word", "categoria_id")
        .agg(F.count("*").alias("score"))
    )
    precision = F.max("score") / (F.sum("score") + SMOOTHING)
    rules = word_counts.groupBy("word").agg(
        _top_category("categoria_id").alias("vote"), (precision**2).alias("strength")
    )

    predictions = (
        skew_aware_join(
            _tokenize_products(products),
            materialize_for_join(rules),
            "word",
            "inner",
            spread_by="source_id",
        )
        .groupBy("source_id", "vote")
        # Sum as decimals so that tie-breaking does not depend on summation order.
        .agg(
            F.sum((F.col("strength") * F.col("weight")).cast("decimal(20,12)")).alias(
                "score"
            )
        )
        .groupBy("source_id")
        .agg(_top_category("vote").alias("winner"))
    )
    category_counts = training.groupBy("categoria_id").agg(F.count("*").alias("score"))
    most_common = F.lit(category_counts.agg(_top_category("categoria_id")).first()[0])
    return project(
        products.join(predictions, "source_id", "left"),
        **passthrough_columns("source_id", "categoria_id"),
        predicted_id=F.coalesce("winner", most_common),
    )


def _top_category(category_col: str) -> Column:
    """Aggregate to the category with the highest ``score``, breaking ties by lowest ID."""
    return F.min_by(category_col, F.struct(-F.col("score"), category_col))


def _tokenize_products(products: DataFrame) -> DataFrame:
    """Explode products into one row per distinct word in each text field, with that field's ``weight``."""

    def tokenize_field(field: str) -> Column:
        # Uppercase first so that letters such as sharp s (U+00DF) case-fold like their uppercase forms.
        words = F.array_distinct(
            F.regexp_extract_all(F.lower(F.upper(field)), F.lit(_WORD), 0)
        )
        weight = F.lit(FIELD_WEIGHTS[field]).alias("weight")
        return F.transform(
            words,
            lambda word: F.struct(
                F.concat(F.lit(f"{field}:"), word).alias("word"), weight
            ),
        )

    tokens = F.flatten(
        F.array_compact(F.array(*(tokenize_field(field) for field in FIELD_WEIGHTS)))
    )
    return products.select("source_id", "categoria_id", F.inline(tokens))
