"""Message logs: the topic read as a batch or a stream, and publishing to files.

A broker source (format "kafka") yields the envelope columns topic, partition, offset,
timestamp, key and value. A folder of Parquet files with the same columns stands in
for it where no broker is reachable, in batch and as a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.schema import ENVELOPE_SCHEMA


def table_path(source_dir: str, name: str) -> str:
    """Path of a named table file in a source folder: <dir>/<name>.parquet."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer partitions than the cluster has cores.

    A file with a single row group is read by one task, which would then parse every
    message alone. Such a scan is repartitioned round-robin over the default
    parallelism; a scan of many files already has enough tasks and is left as it is,
    without a shuffle.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(target) if current < target else df


def read_messages(spark: SparkSession, source_dir: str, name: str = "trip_messages") -> DataFrame:
    """A message log stored as <dir>/<name>.parquet, read in batch."""
    return spread_scan(spark.read.parquet(table_path(source_dir, name)))


def read_table_file(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def read_message_stream(
    spark: SparkSession,
    folder: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    parse_partitions: int | None = None,
) -> DataFrame:
    """Messages as a stream from a folder of Parquet files with the envelope schema.

    The schema is declared, never inferred. glob restricts the files read.
    parse_partitions spreads each micro-batch round-robin over that many tasks before
    parsing, for inputs of a few large single-row-group files.
    """
    reader = spark.readStream.format("parquet").schema(ENVELOPE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(folder)
    return stream.repartition(parse_partitions) if parse_partitions else stream


def stream_parse_partitions(spark: SparkSession, folder: str, glob: str | None = None) -> int | None:
    """Parallelism to spread a file stream over, or None when its files already give
    every core a task. Decided from the current files, as spread_scan does in batch."""
    reader = spark.read.schema(ENVELOPE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    try:
        target = spark.sparkContext.defaultParallelism
        current = reader.parquet(folder).rdd.getNumPartitions()
    except Exception:
        return None
    return target if current < target else None


def read_kafka_stream(
    spark: SparkSession,
    brokers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Messages from a Kafka topic; needs the Kafka connector on the classpath.

    min_partitions splits topic partitions into more Spark tasks, so a topic with few
    partitions (or one hot partition) is still parsed by every core.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return reader.load().select(*[f.name for f in ENVELOPE_SCHEMA.fields])


def publish_messages(messages: DataFrame, folder: str) -> None:
    """Append messages to a landing folder that read_message_stream picks up.

    Each call adds new files, which a running file stream sees as new input.
    """
    cols = [f.name for f in ENVELOPE_SCHEMA.fields]
    messages.select(*cols).write.mode("append").parquet(folder)


def topic_partition(key, partitions: int):
    """Topic partition of a message key: a hash of the key modulo the partition count."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def publish_by_key(messages: DataFrame, folder: str, partitions: int) -> None:
    """Append keyed messages to a folder laid out like a topic: one sub-folder per
    partition, every message of a key in the partition its key hashes to.

    A hot key (a busy zone) fills its partition, but the rebalance lets adaptive
    execution write that partition with several tasks instead of one.
    """
    out = messages.withColumn("partition", topic_partition(F.col("key"), partitions))
    out.hint("rebalance", "partition").write.mode("append").partitionBy("partition").parquet(folder)


def publish_to_kafka(messages: DataFrame, brokers: str, topic: str) -> None:
    """Write messages (key and value) to a Kafka topic; the broker partitions by key.

    Needs the Kafka connector on the classpath.
    """
    (
        messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .save()
    )
