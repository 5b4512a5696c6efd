"""Payment error classification from anomaly features, using bookkeeper verdicts as labels."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.frames import project, union_by_name, passthrough_columns
from cuadre.functions.money import coalesce_zero
from cuadre.functions.rules import is_not_void
from cuadre.learning.payment_anomalies import ANOMALY_FEATURES, with_anomaly_features
from cuadre.sources.scratch import materialize

VERDICT_LABELS = {"correct": 0.0, "wrong": 1.0}
# Precision of the Gaussian prior on the standardized coefficients.
COEFFICIENT_PRECISION = 2.0


def predict_error_probabilities(
    reviews: DataFrame, should_score: Column, history: DataFrame
) -> DataFrame:
    """Return ``id``, ``veredicto`` and ``error_probability`` for the ``reviews`` matching ``should_score``.

    The model is trained on the verdicts of the remaining reviews. Baselines use all reviews and the stored payments
    in ``history``, ignoring verdicts. Unless the training data contains both classes, every probability is 0.5.
    """
    reviews = reviews.withColumn("scored", F.coalesce(should_score, F.lit(False)))
    payments = history.where(is_not_void()).select(
        *(column for column in reviews.columns if column in history.columns)
    )
    enriched = with_anomaly_features(
        union_by_name([reviews, payments.withColumn("id", F.xxhash64("id"))])
    )

    contact_baseline = F.col("of_contact")
    amount_deviation = coalesce_zero(
        contact_baseline["weight"] * F.abs(F.col("size") - contact_baseline["center"])
    )
    # Squared scores act as additive log-likelihood ratios; the linear terms let the model dampen them.
    scores = [
        F.least(score, F.lit(6.0))
        for score in (*map(F.col, (*ANOMALY_FEATURES, "rare_method")), amount_deviation)
    ]
    features = F.array(*scores, *(score * score for score in scores), F.log("history"))
    dataset = materialize(
        enriched.where("scored IS NOT NULL").select(
            "id", "veredicto", "scored", features.alias("raw")
        )
    )
    dataset = dataset.withColumn("features", array_to_vector(F.col("raw")))

    label = F.coalesce(
        *(
            F.when(F.col("veredicto") == verdict, value)
            for verdict, value in VERDICT_LABELS.items()
        )
    )
    training = dataset.withColumn("label", label).where(
        "NOT scored AND label IS NOT NULL"
    )
    num_labeled, num_errors = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    scoring_set = dataset.where("scored")
    probability = F.lit(0.5)
    if 0 < num_errors < num_labeled:
        model = LogisticRegression(
            regParam=COEFFICIENT_PRECISION / num_labeled, maxIter=30, tol=1e-4
        ).fit(training)
        scoring_set = model.transform(scoring_set)
        probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return project(
        scoring_set,
        **passthrough_columns("id", "veredicto"),
        error_probability=probability
    )
