"""Topics: append-only record logs read as streams.

A topic is either a Kafka topic (``kafka://host:port/topic``) or a folder of
parquet files in the shared file system, appended by every write. Both
carry the record id ``seq`` with every record, so a consumer can recognise a
re-delivered record, and both are read as Structured Streaming sources whose
position is stored in the query's checkpoint.

The Kafka forms need the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)
PRESENCE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("action", T.StringType()),
    ]
)
OVERLAY_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

_KAFKA = "kafka://"
# Files of a large topic have at least so many rows.
_FILE_ROWS = 50_000


def _kafka_parts(topic: str) -> tuple[str, str]:
    servers, name = topic[len(_KAFKA) :].split("/", 1)
    return servers, name


def publish(df: DataFrame, topic: str, files: int = 1) -> str:
    """Append a table's rows to a topic.

    For a folder topic every task writes its own rows, in at least ``files``
    new files altogether unless there are fewer rows, and a large table in more,
    as a file is read by one task; for Kafka each row
    becomes one record whose ``seq`` travels in a header. Records are keyless
    unless the table has a column ``key``.
    """
    if topic.startswith(_KAFKA):
        servers, name = _kafka_parts(topic)
        headers = F.array(F.struct(F.lit("seq").alias("key"), F.col("seq").cast("string").cast("binary").alias("value")))
        (
            df.select(*[c for c in df.columns if c == "key"], F.col("value").cast("string").alias("value"), headers.alias("headers"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", name)
            .option("includeHeaders", "true")
            .save()
        )
        return topic
    writer = df.write.mode("append")
    if files > 1:
        rows, cores = df.count(), df.sparkSession.sparkContext.defaultParallelism
        files = max(files, min(rows // _FILE_ROWS, files * cores * 4))
        writer = writer.option("maxRecordsPerFile", max(1, -(-rows // files)))
    writer.parquet(topic)
    return topic


def files_for(spark: SparkSession, topic: str, batches: int) -> int:
    """How many files of a folder topic to read at once to get through it in about ``batches`` batches."""
    return max(1, len(spark.read.parquet(topic).inputFiles()) // batches)


def end_position(spark: SparkSession, topic: str, stored: str) -> int | None:
    """Where a reader starts that begins at the topic's end: the position kept under ``stored``.

    The first call stores the end as it is now, later ones return the same.
    The position of a folder topic is a time in milliseconds: its records so
    far are in files older than that. A Kafka query has positions of its own
    in its checkpoint, so there it is None.
    """
    if topic.startswith(_KAFKA):
        return None
    jvm = spark.sparkContext._jvm
    folder, mark = jvm.org.apache.hadoop.fs.Path(topic), jvm.org.apache.hadoop.fs.Path(f"{stored}/end-position")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(mark):
        newest = max((st.getModificationTime() for st in fs.listStatus(folder)), default=0) if fs.exists(folder) else 0
        new = jvm.org.apache.hadoop.fs.Path(f"{stored}/new-end-position")
        while True:  # until the file system's clock has moved on
            fs.create(new, True).close()
            if fs.getFileStatus(new).getModificationTime() > newest:
                break
            time.sleep(0.002)
        fs.rename(new, mark)
    return fs.getFileStatus(mark).getModificationTime()


def since(position: int) -> Column:
    """Whether a record of a folder topic came at or after a position; older files are not even opened."""
    return F.col("_metadata.file_modification_time") >= F.timestamp_millis(F.lit(position))


def read_topic(
    spark: SparkSession,
    topic: str,
    schema: T.StructType = RAW_SCHEMA,
    files_per_batch: int | None = None,
    from_end: str | None = None,
) -> DataFrame:
    """A stream of the topic's records from the position stored in the checkpoint.

    A query without a stored position starts at the earliest record, or at the
    topic's end if ``from_end`` names the folder to keep that position in. For
    Kafka the record's value is read by ``schema``: as text into a single
    payload column, or else as JSON.
    """
    if topic.startswith(_KAFKA):
        servers, name = _kafka_parts(topic)
        raw = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", name)
            .option("startingOffsets", "latest" if from_end else "earliest")
            .option("includeHeaders", "true")
            .load()
        )
        seq = F.expr("cast(cast(filter(headers, h -> h.key = 'seq')[0].value as string) as bigint)").alias("seq")
        text, rest = F.col("value").cast("string"), [f for f in schema.fields if f.name not in ("seq", "arrival_ts")]
        if len(rest) == 1:
            payload = [text.alias(rest[0].name)]
        else:
            parsed = F.from_json(text, T.StructType(rest))
            payload = [parsed[f.name].alias(f.name) for f in rest]
        return raw.select(seq, F.col("timestamp").alias("arrival_ts"), *payload)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    records = reader.parquet(topic)
    return records.where(since(end_position(spark, topic, from_end))) if from_end else records


def read_topic_table(spark: SparkSession, topic: str, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Everything a folder topic holds, as a table."""
    return spark.read.schema(schema).parquet(topic)


def newest_per_key(spark: SparkSession, topic: str) -> DataFrame:
    """``key`` and ``value`` of the newest record per key of a keyed folder topic; ids grow with time."""
    table = spark.read.schema("seq BIGINT, key STRING, value STRING").parquet(topic)
    return table.groupBy("key").agg(F.max_by("value", "seq").alias("value"))
