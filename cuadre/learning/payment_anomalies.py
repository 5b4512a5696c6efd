"""Anomaly detection for payments, using contact and account baselines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.frames import project, passthrough_columns
from cuadre.functions.money import coalesce_zero
from cuadre.functions.rules import is_not_void
from cuadre.operators.joins import (
    join_dimensions,
    skew_aware_join,
    materialize_for_join,
)
from cuadre.operators.ordered import add_running_totals

# Number of payments at which a group's own statistics get the same weight as the broader group's.
SHRINKAGE_PRIOR_COUNT = 5
# Lower bound on the spread of log amounts; without it, any change to a fixed fee would have an infinite z-score.
MIN_SPREAD = 0.25
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# Payments scoring at or above this threshold are flagged.
ANOMALY_THRESHOLD = 3.0

# Anomaly feature columns, measured in standard deviations. Each name is also a possible ``reason`` value.
ANOMALY_FEATURES = (
    "high_amount",
    "low_amount",
    "rare_sign",
    "rare_direction",
    "rare_account",
)

_CONTACT = "contacto_source_id"
_ACCOUNT = "cuenta_bancaria_id"


def rank_payments(
    payments: DataFrame, contacts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Score each non-void payment with a non-null amount and assign ``review_rank`` by descending score.

    The score is the L2 norm of ``ANOMALY_FEATURES``, treating them as independent errors. Payments at or above
    ``ANOMALY_THRESHOLD`` are flagged ``unusual``; only those get a ``reason``, the name of their largest feature.
    """
    name_lookups = [
        project(contacts, contacto_source_id="id", contacto=F.trim("nombre")),
        project(accounts, cuenta_bancaria_id="id", cuenta_bancaria=F.trim("nombre")),
    ]
    score = F.round(F.sqrt(sum(F.col(name) ** 2 for name in ANOMALY_FEATURES)), 4)
    top_feature = F.greatest(
        *(
            F.struct(F.col(name).alias("size"), F.lit(name).alias("name"))
            for name in ANOMALY_FEATURES
        )
    )
    scored = project(
        with_anomaly_features(
            payments.where(is_not_void() & F.isnotnull("monto")), name_lookups
        ),
        source_id="id",
        **passthrough_columns(
            _CONTACT,
            "contacto",
            _ACCOUNT,
            "cuenta_bancaria",
            "tipo",
            "fecha",
            "monto",
            "usual_amount",
        ),
        score=score,
        unusual=score >= ANOMALY_THRESHOLD,
        reason=F.when(score >= ANOMALY_THRESHOLD, top_feature["name"]),
    )
    return add_running_totals(scored, [], [F.desc("score"), "source_id"], "review_rank")


def with_anomaly_features(
    payments: DataFrame, name_lookups: list[DataFrame] | None = None
) -> DataFrame:
    """Add ``usual_amount``, the ``ANOMALY_FEATURES``, ``rare_method`` and ``history`` (the contact's payment count).

    Amounts are compared with the contact's baseline on a log scale. With few payments, that baseline shrinks
    toward the account's, which shrinks toward that of all payments in the same direction. Sign, direction, account
    and method are compared with the contact's other payments. Statistics and ``name_lookups`` are resolved once
    per profile (a distinct combination of those values, keyed by ``habit``), so the payments are joined only once.
    """
    prepared = payments.withColumnRenamed("cliente_id", _CONTACT).withColumns(
        # Wrap join keys in structs to make the joins null-safe.
        {
            "size": F.log1p(F.abs("monto")),
            "direction": F.struct("tipo"),
            "negative": F.col("monto") < 0,
        }
    )
    keys = [_CONTACT, _ACCOUNT, "direction", "negative", "metodo_pago"]
    counts = materialize_for_join(
        prepared.groupBy(*keys).agg(F.count("*").alias("uses"))
    )
    negative_share = (
        F.sum(F.when(F.col("negative"), F.col("uses")).otherwise(0)) + 0.5
    ) / (F.sum("uses") + 1)
    baselines = [
        materialize_for_join(_compute_amount_baselines(prepared, "overall")),
        materialize_for_join(
            _compute_amount_baselines(prepared, "of_account", _ACCOUNT)
        ),
        _compute_amount_baselines(prepared, "of_contact", _CONTACT),
        materialize_for_join(
            counts.groupBy("direction").agg(negative_share.alias("negative_share"))
        ),
    ]
    profiles = _with_rarity_scores(
        join_dimensions(counts, baselines + (name_lookups or []), spread_by=keys)
    )
    join_key = F.struct(*keys).alias("habit")
    joined = skew_aware_join(
        prepared.select("*", join_key),
        profiles.select("*", join_key).drop(*keys),
        "habit",
        spread_by="id",
    )

    z_score = (F.col("size") - _shrinkage_estimate("center")) / F.greatest(
        _shrinkage_estimate("spread"), F.lit(MIN_SPREAD)
    )
    return joined.withColumns(
        {
            "usual_amount": F.round(F.expm1(_shrinkage_estimate("center")), 2),
            "high_amount": F.greatest(z_score, F.lit(0.0)),
            "low_amount": F.greatest(-z_score, F.lit(0.0)),
        }
    )


def _with_rarity_scores(profiles: DataFrame) -> DataFrame:
    """Add rarity scores and ``history``. Window partitions stay small, with one row per profile, not per payment."""
    contact_window = Window.partitionBy(_CONTACT)

    def count_payments(*partition_cols: str) -> Column:
        return F.sum("uses").over(Window.partitionBy(_CONTACT, *partition_cols))

    def to_z_score(likelihood_ratio: Column) -> Column:
        # A likelihood ratio r corresponds to a z-score of sqrt(2 ln r).
        return F.sqrt(2 * F.log(F.greatest(likelihood_ratio, F.lit(1.0))))

    sign_prior = F.when(F.col("negative"), F.col("negative_share")).otherwise(
        1 - F.col("negative_share")
    )
    # Use leave-one-out counts so that a single payment with the wrong sign does not mask its own anomaly.
    same_sign_count = count_payments("direction", "negative") - 1
    other_count = count_payments("direction") - 1
    sign_prob = (same_sign_count + SHRINKAGE_PRIOR_COUNT * sign_prior) / (
        other_count + SHRINKAGE_PRIOR_COUNT
    )
    profiles = profiles.withColumns(
        {"history": count_payments(), "rare_sign": to_z_score(1 / sign_prob - 1)}
    )
    source_cols = {
        "rare_direction": "direction.tipo",
        "rare_account": _ACCOUNT,
        "rare_method": "metodo_pago",
    }
    for name, column in source_cols.items():
        rarity = (F.max(name).over(contact_window) + SHRINKAGE_PRIOR_COUNT) / (
            F.col(name) + SHRINKAGE_PRIOR_COUNT
        )
        has_keys = F.isnotnull(_CONTACT) & F.isnotnull(column)
        profiles = profiles.withColumn(name, count_payments(column)).withColumn(
            name, to_z_score(F.when(has_keys, rarity))
        )
    return profiles


def _compute_amount_baselines(
    payments: DataFrame, output_col: str, *group_cols: str
) -> DataFrame:
    """Compute a struct of log-amount median, spread and shrinkage weight per direction and ``group_cols``."""
    quartiles = F.percentile_approx("size", [0.25, 0.5, 0.75])
    baseline = F.struct(
        quartiles[1].alias("center"),
        ((quartiles[2] - quartiles[0]) / NORMAL_IQR).alias("spread"),
        (F.count("*") / (F.count("*") + SHRINKAGE_PRIOR_COUNT)).alias("weight"),
    )
    return payments.groupBy("direction", *group_cols).agg(baseline.alias(output_col))


def _shrinkage_estimate(statistic: str) -> Column:
    """Blend the overall statistic with the account's and then the contact's by shrinkage weight, where available."""
    estimate = F.col("overall")[statistic]
    for baseline in (F.col("of_account"), F.col("of_contact")):
        estimate += coalesce_zero(baseline["weight"] * (baseline[statistic] - estimate))
    return estimate
