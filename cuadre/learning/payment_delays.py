"""Prediction of the number of days until an invoice is paid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.frames import filter_without_pushdown, project, passthrough_columns
from cuadre.functions.coerce import to_day
from cuadre.functions.money import coalesce_zero
from cuadre.functions.rules import is_not_void
from cuadre.functions.variant import read_elements
from cuadre.operators.joins import skew_aware_join
from cuadre.sources.scratch import materialize

# Grouping columns for residual corrections, coarsest first. Each maps to the number of invoices at which
# a group's median residual gets a weight of 0.5.
GROUP_REGULARIZATION = {"has_due_date": 0.0, "terms": 3.0, "client": 1.0}


def days_to_pay() -> Column:
    """Return the days from the invoice date to its last non-void payment, or null if the invoice is not closed."""
    payments = read_elements("pagos_aplicados", "status", "date")
    dates = F.transform(
        payments,
        lambda payment: F.when(is_not_void(payment["status"]), to_day(payment["date"])),
    )
    return F.when(F.col("estado") == "closed", F.datediff(F.array_max(dates), "fecha"))


def predict_days_to_pay(history: DataFrame, invoices: DataFrame) -> DataFrame:
    """Train on the paid invoices in ``history`` and return ``predicted_days`` for each row of ``invoices``.

    The baseline prediction is the credit period in days. Each grouping in turn adds the regularized median
    residual of the invoice's group; medians minimize absolute error and are robust to outliers such as
    invoices paid years late. ``actual_days`` is passed through for evaluation only. If there is no
    training data, every prediction is 0.
    """
    training = materialize(
        filter_without_pushdown(_build_features(history), F.isnotnull("actual_days"))
    )
    scored = _build_features(invoices)
    if training.isEmpty():
        scored = scored.withColumn("predicted", F.lit(0.0))
    else:
        for group_col, prior_count in GROUP_REGULARIZATION.items():
            residual_quantiles = F.percentile_approx(
                F.col("actual_days") - F.col("predicted"), [0.4, 0.5, 0.6]
            )
            smoothed_median = (
                residual_quantiles[0] + residual_quantiles[1] + residual_quantiles[2]
            ) / 3
            correction = smoothed_median * F.count("*") / (F.count("*") + prior_count)
            corrections = materialize(
                training.groupBy(group_col).agg(correction.alias("correction"))
            )
            training, scored = (
                _apply_corrections(df, corrections, group_col)
                for df in (training, scored)
            )
    return project(
        scored,
        **passthrough_columns("source_id", "actual_days"),
        predicted_days=F.greatest("predicted", F.lit(0.0))
    )


def _build_features(invoices: DataFrame) -> DataFrame:
    credit_days = F.datediff("fecha_vencimiento", "fecha")
    return project(
        invoices,
        source_id="id",
        actual_days=days_to_pay(),
        has_due_date=credit_days.isNotNull(),
        terms=F.coalesce(
            credit_days.cast("string"), F.concat(F.lit("term "), "termino_pago_id")
        ),
        client="cliente_id",
        predicted=coalesce_zero(credit_days).cast("double"),
    )


def _apply_corrections(
    df: DataFrame, corrections: DataFrame, group_col: str
) -> DataFrame:
    joined = skew_aware_join(df, corrections, group_col, spread_by="source_id")
    return joined.withColumn(
        "predicted", F.col("predicted") + coalesce_zero("correction")
    ).drop("correction")
