"""Table reads and writes by path, in the session's table format.

The format is Spark's setting spark.sql.sources.default: Parquet unless changed, ORC, or
Delta Lake and others whose connector is on the classpath.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FORMAT_CONF = "spark.sql.sources.default"
#: Codec of table files; keys and raw texts take about a third less room than with Parquet's default.
COMPRESSION = "zstd"
#: How much one task reads where whole rows are sorted before they are shuffled: what fits its memory.
SORTED_SCANS = {"spark.sql.files.maxPartitionBytes": "32m"}
#: The same where stored messages are parsed first, which makes them about twelve times as large as their files.
PARSED_READ = 16 * 1024 * 1024
PARSED_SCANS = {"spark.sql.files.maxPartitionBytes": str(PARSED_READ)}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Use the given session settings within the block, but for those that the session has set itself."""
    unset = {name: value for name, value in values.items() if spark.conf.get(name, None) is None}
    for name, value in unset.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)


@contextmanager
def table_format(spark: SparkSession, name: str) -> Iterator[None]:
    """Read and write tables in the named format within the block.

    Fails before anything else happens if the format is not installed.
    """
    try:
        spark.read.format(name).schema("probe int").load([])
    except (PySparkException, Py4JJavaError) as error:
        if "DATA_SOURCE_NOT_FOUND" in str(error):
            raise ValueError(f"the table format {name} is not installed") from error
    before = spark.conf.get(FORMAT_CONF)
    spark.conf.set(FORMAT_CONF, name)
    try:
        yield
    finally:
        spark.conf.set(FORMAT_CONF, before)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.load(path)


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A table's existing rows and then its later appends, as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def written_by_stream(spark: SparkSession, path: str) -> bool:
    """Whether a streaming query has written files at path, whose log batch readers follow."""
    log = spark._jvm.org.apache.hadoop.fs.Path(path, "_spark_metadata")
    return log.getFileSystem(spark._jsc.hadoopConfiguration()).exists(log)


def _refuse_stream_output(df: DataFrame, path: str) -> None:
    if written_by_stream(df.sparkSession, path):
        raise ValueError(f"{path} is written by a stream; batch writes there would be invisible or break it")


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at path with df; the old files go before the new ones are complete."""
    _refuse_stream_output(df, path)
    writer = df.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    _refuse_stream_output(df, path)
    writer = df.write.mode("append").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in df; every other partition stays."""
    _refuse_stream_output(df, path)
    (
        df.write.mode("overwrite")
        .option("compression", COMPRESSION)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .save(path)
    )


def append_text(spark: SparkSession, lines: list[str], path: str) -> None:
    """Append a few lines to a folder of text files."""
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("append").text(path)
