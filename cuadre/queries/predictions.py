"""Model queries that score rows excluded from training and return actual values alongside predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.learning.payment_anomalies import rank_payments
from cuadre.learning.payment_delays import predict_days_to_pay
from cuadre.learning.payment_reviews import predict_error_probabilities
from cuadre.learning.product_categories import label_products, suggest_categories
from cuadre.learning.quote_wins import win_probabilities
from cuadre.queries import read_bronze_tables
from cuadre.sources.export import Export

# Documents before this date are used for training; those on or after it are scored.
SCORING_START_DATE = date(2025, 1, 1)
# Labelled rows with a matching id (about 20%) are held out of training to measure accuracy.
HOLDOUT_ID_PATTERN = r"[05]\z"


def _split_by_date(documents: DataFrame, day: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("fecha") < F.lit(day.isoformat()).cast("date")
    return documents.where(is_before_cutoff), documents.where(~is_before_cutoff)


def quote_win_model(
    spark: SparkSession, data_dir: str, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Predict the probability that each newer quote is billed, training on older quotes with a known outcome."""
    return win_probabilities(
        *_split_by_date(
            read_bronze_tables(spark, data_dir)["cotizaciones"], scored_from
        )
    )


def days_to_pay_model(
    spark: SparkSession, data_dir: str, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Predict the days until each newer invoice is paid, training on older paid invoices."""
    return predict_days_to_pay(
        *_split_by_date(
            read_bronze_tables(spark, data_dir)["facturas_venta"], scored_from
        )
    )


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for products that lack a valid one and for the holdout set."""
    bronze = read_bronze_tables(spark, data_dir)
    products = label_products(bronze["productos"], bronze["categorias_productos"])
    should_score = F.isnull("categoria_id") | F.col("source_id").rlike(
        HOLDOUT_ID_PATTERN
    )
    return suggest_categories(
        products.where(~should_score), products.where(should_score)
    )


def payment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payments by how anomalous they are for their contact and account."""
    bronze = read_bronze_tables(spark, data_dir)
    return rank_payments(
        bronze["pagos"], bronze["contactos"], bronze["cuentas_bancarias"]
    )


def payment_review_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a bookkeeper marks a payment as incorrect, for unlabelled and holdout reviews."""
    export = Export(spark, data_dir)
    should_score = F.isnull("veredicto") | F.col("id").cast("string").rlike(
        HOLDOUT_ID_PATTERN
    )
    return predict_error_probabilities(
        export.reviewed_payments, should_score, export["pagos"]
    )
