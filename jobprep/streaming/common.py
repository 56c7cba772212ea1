"""Shared plumbing for the incremental jobs: stream runs and batch-keyed partitions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_landed_stream(spark: SparkSession, pattern: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed Parquet files matching ``pattern`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def write_batch_part(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch's rows to ``folder/batch=<id>``, replacing that batch only."""
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything landed so far, then stop; a later run resumes from the checkpoint."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def read_parts(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All batch partitions of a folder (empty with the schema when nothing was written yet)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(f"{folder}/batch=*").drop("batch")


def keep_latest(rows: DataFrame, fetches: DataFrame, key: str, ts: str) -> DataFrame:
    """Rows that belong to their key's latest fetch in the fetch log."""
    latest = fetches.groupBy(key).agg(F.max(ts).alias("_latest"))
    return rows.join(latest, key).where(F.col(ts) == F.col("_latest")).drop("_latest")


def one_per(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per key (rows sharing the key and ``order`` value are copies)."""
    w = Window.partitionBy(*keys).orderBy(F.desc(order))
    return df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")
