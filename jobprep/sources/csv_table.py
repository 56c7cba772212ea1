"""Header CSV tables that survive a round trip: quoted fields, embedded line breaks, blanks kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_FILE = 20_000  # a file whose fields may span lines is read by one task
_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}


def write_csv_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a header CSV folder with no index column; white space around values is kept.

    No file has more than ``ROWS_PER_FILE`` rows.
    """
    (
        df.write.mode(mode)
        .options(**_OPTIONS)
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a header CSV folder with a declared schema; quoted fields may span lines."""
    return (
        spark.read.options(**_OPTIONS)
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
