"""Table input and output.

Tables are Parquet files or folders read lazily, so filters and column
selections reach the scan (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# Quotes are doubled, blanks kept, and line breaks may stand inside a value.
CSV_FORMAT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: What quoted empty texts are read as at first, to tell them from nulls; no character of any text.
EMPTY = "\uffff"


@contextmanager
def any_charset(spark: SparkSession) -> Iterator[None]:
    """Let the session read and write text in every Java charset, not only Unicode and ISO-8859-1.

    Spark looks at this when a query runs, so act on what was read before leaving the block."""
    name = "spark.sql.legacy.javaCharsets"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, encoding: str = "UTF-8") -> DataFrame:
    """Read headed CSV. An explicit schema is preferred; without one types are inferred.

    Encodings other than Unicode ones and ``ISO-8859-1`` need ``any_charset``. As values may hold line breaks,
    a file is read by one task.
    """
    reader = spark.read.options(**CSV_FORMAT, multiLine="true", encoding=encoding, emptyValue=EMPTY)
    rows = (reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")).csv(path)
    texts = [n for n, kind in rows.dtypes if kind == "string"]
    return rows.withColumns({n: F.when(F.col(f"`{n}`") == EMPTY, "").otherwise(F.col(f"`{n}`")) for n in texts})


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8", file_rows: int = 1_000_000) -> str:
    """Write headed CSV files of at most ``file_rows`` rows each to a new folder.

    Nulls are written as nothing, empty texts as two quotes. Order is not kept, so write the key.
    """
    df.write.options(**CSV_FORMAT, encoding=encoding, maxRecordsPerFile=file_rows).csv(path)
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    """Write a Parquet table, optionally partitioned by columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def create_catalog_table(
    spark: SparkSession, database: str, table: str, ddl_columns: str, location: str
) -> str:
    """Create a database and a typed, empty Parquet table at ``location``.

    Returns the qualified table name. Fails if the table exists already.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{table}`"
    spark.sql(f"CREATE TABLE {qualified} ({ddl_columns}) USING parquet LOCATION '{location}'")
    return qualified


def append_rows(df: DataFrame, qualified_table: str) -> None:
    """Append rows to a catalog table, matching columns by position and type."""
    df.write.insertInto(qualified_table, overwrite=False)
