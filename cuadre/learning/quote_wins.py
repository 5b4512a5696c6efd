"""Prediction of the probability that a quote is won (billed)."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.frames import project
from cuadre.functions.coerce import to_number
from cuadre.functions.money import coalesce_zero
from cuadre.functions.rules import purchase_discount
from cuadre.functions.variant import json_text, read_json
from cuadre.operators.joins import skew_aware_join
from cuadre.sources.scratch import materialize

OUTCOMES = {"billed": True, "unbilled": False}

# Precision of the Gaussian priors, in log-odds, on the shared coefficients and on each client's offset.
COEFFICIENT_PRECISION = 1.0
CLIENT_PRECISION = 3.0

_FEATURES = [
    "seller",
    "currency",
    "log_total",
    "lacks_total",
    "log_lines",
    "discounted_share",
]
_HASHED_FEATURES = 1 << 12


def outcome() -> Column:
    """Return whether a quote was won, or null if it has no outcome yet."""
    return F.coalesce(
        *(F.when(F.col("estado") == status, won) for status, won in OUTCOMES.items())
    )


def win_probabilities(history: DataFrame, quotes: DataFrame) -> DataFrame:
    """Train on the labeled quotes in ``history`` and return a ``win_probability`` for each row of ``quotes``.

    Fits a logistic regression on seller, size, currency and discount features, then adds a per-client offset
    estimated from the residuals and shrunk toward 0 for clients with few quotes. ``won`` is passed
    through for evaluation and does not affect the score. Unless the training data contains both classes,
    every probability is 0.5.
    """
    training = materialize(_build_features(history.where(outcome().isNotNull())))
    num_labeled, num_won = training.agg(F.count("*"), F.count_if("won")).first()
    if num_won in (0, num_labeled):
        return project(
            quotes, source_id="id", won=outcome(), win_probability=F.lit(0.5)
        )

    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_HASHED_FEATURES
    )
    regression = LogisticRegression(
        regParam=COEFFICIENT_PRECISION / num_labeled, maxIter=30, tol=1e-4
    )
    training = hasher.transform(
        training.withColumn("label", F.col("won").cast("double"))
    )
    model = regression.fit(training)
    log_odds = vector_to_array(F.col("rawPrediction"))[1]

    # Estimate the offset with one Newton step from 0 on the client's penalized log-likelihood.
    probability = _sigmoid(log_odds)
    offset = F.sum(F.col("label") - probability) / (
        F.sum(probability * (1 - probability)) + CLIENT_PRECISION
    )
    client_offsets = materialize(
        model.transform(training).groupBy("client").agg(offset.alias("offset"))
    )

    scoring_set = skew_aware_join(
        _build_features(quotes), client_offsets, "client", spread_by="source_id"
    )
    return project(
        model.transform(hasher.transform(scoring_set)),
        source_id="source_id",
        won="won",
        # Round off floating-point noise caused by the order in which tasks aggregate gradients.
        win_probability=F.round(_sigmoid(log_odds + coalesce_zero("offset")), 6),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _is_discounted(line: Column) -> Column:
    return (
        F.coalesce(
            purchase_discount(line["discount"]),
            to_number(json_text(line["discount"], "value")),
        )
        > 0
    )


def _build_features(quotes: DataFrame) -> DataFrame:
    parsed = quotes.withColumn(
        "lines", read_json("items", "array<struct<discount:variant>>")
    )
    num_lines = F.array_size("lines")
    total = F.col("total").cast("double")
    return project(
        parsed,
        source_id="id",
        client="cliente_id",
        won=outcome(),
        seller="vendedor_id",
        currency=read_json("moneda", "string", "code"),
        log_total=F.log1p(F.greatest(total, F.lit(0.0))),
        lacks_total=(coalesce_zero(total) <= 0).cast("double"),
        log_lines=F.log1p(coalesce_zero(num_lines)),
        discounted_share=coalesce_zero(
            F.try_divide(F.array_size(F.filter("lines", _is_discounted)), num_lines)
        ),
    )
