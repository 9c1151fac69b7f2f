"""Table output: write, then read back what was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.tables import CSV_OPTIONS


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a finished write left a table at ``path`` (on any file system Hadoop can reach)."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    return bool(mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                append: bool = False) -> None:
    """Write ``df`` as a new table at ``path``.

    An existing table there is an error unless the caller asks to ``append``
    to it, which leaves its files as they are (``VersionedTable`` replaces tables).  No index
    column is added; column names, types, nulls and text are kept as they are.
    The write is one task per partition, so it scales with the cluster; a
    failed task is retried without leaving partial output behind.
    """
    writer = df.write.mode("append" if append else "errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_back(spark: SparkSession, path: str, like: DataFrame | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a written table; ``like`` supplies the schema so nothing is inferred."""
    reader = spark.read.format(fmt)
    if like is not None:
        reader = reader.schema(like.schema)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    return reader.load(path)


def write_and_read(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` and return the table read back from storage.

    Reading back cuts the lineage: later stages and reports start from the
    stored table instead of recomputing the plan that produced it.
    """
    write_table(df, path, fmt)
    return read_back(df.sparkSession, path, like=df, fmt=fmt)
