"""Rolling text archive: one UTF-8 line per record in hourly folders.

Lines go to ``bucket=yyyy-MM-dd--HH`` folders (UTC hour of arrival). Files roll
at every micro-batch (the trigger interval plays the age limit) and at the size
limit. There is no idle-time limit: a finished batch leaves no file open.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomflow.functions.time import utc_text
from roomflow.operators.ordered import running_sum
from roomflow.session import run_dir
from roomflow.streaming.runtime import run
from roomflow.streaming.seen_ids import SeenIds


@dataclass(frozen=True)
class RollingPolicy:
    """Age, idle time and size at which a part file is closed."""

    max_age: str
    idle: str
    max_bytes: int


# The archive's two profiles: standard 15 min / 5 min / 128 MiB, fast 1 s / 1 s / 128 MiB.
STANDARD = RollingPolicy("15 minutes", "5 minutes", 128 * 1024 * 1024)
FAST = RollingPolicy("1 second", "1 second", 128 * 1024 * 1024)


def bucket(ts) -> F.Column:
    return utc_text(ts, "yyyy-MM-dd--HH")


def _in_files(lines: DataFrame, max_bytes: int) -> DataFrame:
    """The lines dealt to one partition per file: an hour's lines in order, cut where their bytes add up to the limit.

    A file goes over the limit by one line at most.
    """
    sized, order = lines.withColumn("bytes", F.octet_length("value") + 1), ["bucket", "arrival_ts", "seq"]
    place = F.struct("arrival_ts", "seq")
    # One row per hour, with the places where its files begin if it needs several.
    hours = sized.groupBy("bucket").agg(F.sum("bytes").alias("bytes")).persist()
    large = hours.where(F.col("bytes") > max_bytes).select("bucket")
    starts = F.array().cast("array<struct<arrival_ts: timestamp, seq: bigint>>")
    if large.isEmpty():
        files = hours.select("bucket", starts.alias("starts"))
    else:
        rows = sized.join(F.broadcast(large), "bucket", "left_semi").select(*order, "bytes", F.col("bytes").alias("total"))
        cut = F.floor((F.col("total") - F.col("bytes")) / max_bytes).alias("cut")
        cuts = running_sum(rows, order, ["total"]).groupBy("bucket", cut).agg(F.min(place).alias("start"))
        cuts = cuts.groupBy("bucket").agg(F.collect_list("start").alias("starts"))
        files = hours.select("bucket").join(cuts, "bucket", "left").select("bucket", F.coalesce("starts", starts).alias("starts"))
    n = F.greatest(F.size("starts"), F.lit(1))
    files = files.select("bucket", "starts", (F.sum(n).over(Window.orderBy("bucket")) - n).alias("first"), n.alias("n")).persist()
    n_files = files.agg(F.sum("n")).first()[0] or 1
    within = F.greatest(F.size(F.filter("starts", lambda start: start <= place)), F.lit(1)) - 1
    dealt = lines.join(F.broadcast(files), "bucket").withColumn("file", (F.col("first") + within).cast("int")).repartitionById(n_files, "file")
    return dealt.sortWithinPartitions("arrival_ts", "seq").select("value", "bucket")


def archive_batch(batch: DataFrame, path: str, batch_id: int, policy: RollingPolicy = STANDARD) -> None:
    """Add a micro-batch of ``seq, arrival_ts, value`` rows to the archive, once.

    Files are written aside and then moved into their hourly folders under
    names made of the batch and their place in it. A batch that runs again
    gives the same files, so those that are there already stay untouched.
    """
    # Kept, as it is read for the sizes first and then for the files.
    lines = batch.select("seq", "arrival_ts", "value", bucket(F.col("arrival_ts")).alias("bucket")).persist()
    staged = f"{run_dir(batch.sparkSession, 'archive')}/batch-{batch_id}"
    _in_files(lines, policy.max_bytes).write.partitionBy("bucket").text(staged)
    lines.unpersist()
    jvm = batch.sparkSession.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(staged)
    fs = folder.getFileSystem(batch.sparkSession.sparkContext._jsc.hadoopConfiguration())
    for hour in [st.getPath() for st in fs.listStatus(folder) if st.isDirectory()]:
        target = f"{path}/{hour.getName()}"
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(target))
        for number, name in enumerate(sorted(st.getPath().getName() for st in fs.listStatus(hour))):
            final = jvm.org.apache.hadoop.fs.Path(f"{target}/batch-{batch_id}-{number}.txt")
            if not fs.exists(final):
                fs.rename(jvm.org.apache.hadoop.fs.Path(hour, name), final)
    fs.delete(folder, True)


def archive(
    stream: DataFrame, path: str, checkpoint: str, policy: RollingPolicy = STANDARD, available_now: bool = True, seen: SeenIds | None = None
) -> StreamingQuery:
    """Archive a stream of ``seq, arrival_ts, value`` rows as text lines, without the copies that ``seen`` tells.

    It reads what the stream holds and stops, or else runs until stopped, with
    a new batch whenever a file would reach its age.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        archive_batch(batch, path, batch_id, policy)

    return run(stream, checkpoint, seen.once(on_batch) if seen else on_batch, every=None if available_now else policy.max_age)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """bucket, line: every archived line with its hour folder; only a line feed ends a line."""
    df = spark.read.format("text").option("lineSep", "\n").schema("value STRING, bucket STRING").load(path)
    return df.select("bucket", F.col("value").alias("line"))
