"""Approximate aggregations using mergeable sketches, so shuffle size does not grow with the document count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.frames import Tables, project, union_by_name, union_with_label
from cuadre.functions.rules import month_start
from cuadre.model.entities import DOCUMENT_TABLES

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
SKETCH_BITS = 14
TRAILING_MONTHS = 12

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error within each group is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def estimate_active_clients(*documents: DataFrame) -> DataFrame:
    """Return the document count and estimated monthly and trailing-year distinct clients per month with data."""
    client_activity = union_by_name(
        df.select("cliente_id", "fecha") for df in documents
    ).dropna()
    monthly_sketches = client_activity.groupBy(month_start().alias("month")).agg(
        F.count("*").alias("documents"),
        # Hash first because the sketch ignores the empty string, which is a valid ID.
        F.hll_sketch_agg(F.xxhash64("cliente_id"), SKETCH_BITS).alias("sketch"),
    )
    is_report_month = F.col("lag") == 0
    return (
        monthly_sketches.withColumn(
            "lag", F.explode(F.sequence(F.lit(0), F.lit(TRAILING_MONTHS - 1)))
        )
        .groupBy(F.add_months("month", "lag").alias("month_start"))
        .agg(
            F.max(F.when(is_report_month, F.col("documents"))).alias("documents"),
            F.max(F.when(is_report_month, F.hll_sketch_estimate("sketch"))).alias(
                "clients"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("clients_12m"),
        )
        .where("documents IS NOT NULL")
    )


def estimate_amount_quantiles(bronze: Tables) -> DataFrame:
    """Return the exact count, min and max, and approximate quantiles of amounts by document table and year."""
    amounts = union_with_label(
        {
            table: project(
                bronze[table],
                doc_year=F.year("fecha"),
                amount="monto" if table == "pagos" else "total",
            )
            for table in DOCUMENT_TABLES
        }
    )
    amounts = project(
        amounts.where("amount IS NOT NULL"),
        cohort=F.struct("tabla", "doc_year"),
        amount="amount",
        as_double=F.col("amount").cast("double"),
    )
    # Safe to broadcast: at most one row per table and calendar year, regardless of input size.
    estimates = amounts.groupBy("cohort").agg(
        F.percentile_approx(
            "as_double", list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("estimates")
    )
    # The sketch uses doubles, so a second pass maps each estimate back to the exact stored amount.
    quantile_exprs = [
        F.min(
            F.when(F.col("as_double") == F.col("estimates")[index], F.col("amount"))
        ).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return (
        amounts.join(F.broadcast(estimates), "cohort")
        .groupBy("cohort.tabla", "cohort.doc_year")
        .agg(
            F.count("*").alias("documents"),
            F.min("amount").alias("min_amount"),
            *quantile_exprs,
            F.max("amount").alias("max_amount"),
        )
    )
