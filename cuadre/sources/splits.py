"""Increase parallelism for input that Spark cannot split."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from cuadre.sources.folders import get_java_class

# Minimum input size that justifies a separate task, in compressed bytes.
BYTES_PER_TASK = 2 << 20


def repartition_if_unsplittable(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` before expensive parsing if doing so more than doubles the parallelism.

    A Parquet row group is read by a single task, and export tools often write a table as one row group.
    A table with enough files or row groups, which includes any large table, is returned unchanged.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    # Count the paths in the JVM to avoid transferring a large table's file list to Python.
    files = df._jdf.inputFiles()
    if num_cores <= 2 * len(files) or not all(
        file.endswith(".parquet") for file in files
    ):
        return df
    input_files = [_get_parquet_input_file(spark, file) for file in files]
    num_tasks = min(
        num_cores, sum(file.getLength() for file in input_files) // BYTES_PER_TASK
    )
    if num_tasks <= 2 * len(files) or num_tasks <= 2 * sum(
        _count_row_groups(spark, file) for file in input_files
    ):
        return df
    return df.repartition(num_tasks, key)


def _get_parquet_input_file(spark: SparkSession, uri: str):
    path = get_java_class(spark, "org.apache.hadoop.fs.Path")(
        get_java_class(spark, "java.net.URI")(uri)
    )
    input_file_class = get_java_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    return input_file_class.fromPath(path, spark._jsc.hadoopConfiguration())


def _count_row_groups(spark: SparkSession, file) -> int:
    with closing(
        get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(file)
    ) as reader:
        return reader.getRowGroups().size()
