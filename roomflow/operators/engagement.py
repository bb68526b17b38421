"""How viewers take part: time watched, comment floods, the way to a first gift, and moments worth a clip.

Inputs have one row per record. A viewer may hold a large share of all rows, so
nothing gathers a viewer's rows in one task: what depends on a viewer's earlier
rows uses the range-partitioned scans of :mod:`roomflow.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions import utc_day
from roomflow.functions.time import duration_seconds
from roomflow.operators.ordered import last_marked, previous_in_group, running_sum, shuffle_partitions

MINUTE = 60_000_000  # microseconds

# A viewer without a sign for longer than this is taken to have left unseen.
LONGEST_SILENCE = "30 minutes"
# A flood is this many equal comments of one viewer, each soon after the one before.
FLOOD_GAP, FLOOD_COMMENTS = "5 minutes", 3
# Clips for each day, and how far apart they start.
CLIPS, CLIP_DISTANCE = 5, "10 minutes"


def _micros(duration: str) -> int:
    return duration_seconds(duration) * 1_000_000


def _minute(micros: Column) -> Column:
    return F.floor(micros / MINUTE)


def _of_type(*types: str) -> Column:
    return F.col("event_type").isin(*types)


def audience_minutes(presence: DataFrame, events: DataFrame, longest_silence: str = LONGEST_SILENCE) -> DataFrame:
    """window_start, viewers, avg_viewers: who watched in each minute, and how many at a time on average.

    Connections and events are both signs of a viewer, who watches from one
    sign to the next unless the first is a disconnect or the next comes later
    than ``longest_silence``. A lost disconnect therefore adds nothing.
    """

    def signs(rows: DataFrame, from_log: int, leaves: Column) -> DataFrame:
        found = rows.where(F.col("user_id").isNotNull())
        return found.select("user_id", F.unix_micros("arrival_ts").alias("at"), F.lit(from_log).alias("from_log"), "seq", leaves.cast("int").alias("leaves"))

    both = signs(events, 0, F.lit(False)).unionByName(signs(presence, 1, F.col("action") == "disconnect"))
    steps = previous_in_group(both, "user_id", ["at", "from_log", "seq"], ["at", "leaves"])
    start, end = F.col("prev_at"), F.col("at")
    watched = steps.where((F.col("prev_leaves") == 0) & (end > start) & (end - start <= _micros(longest_silence)))
    pieces = watched.select("user_id", "prev_at", "at", F.explode(F.sequence(_minute(start), _minute(end - 1))).alias("minute"))
    inside = F.least(end, (F.col("minute") + 1) * MINUTE) - F.greatest(start, F.col("minute") * MINUTE)
    # In as many partitions as set: the shuffled rows are so small that Spark would merge them into few tasks, which need many times their size.
    spread = pieces.select("minute", "user_id", inside.alias("inside")).repartition(shuffle_partitions(both), "minute", "user_id")
    per_viewer = spread.groupBy("minute", "user_id").agg(F.sum("inside").alias("watched"))
    per_minute = per_viewer.groupBy("minute").agg(F.count("*").alias("viewers"), F.sum("watched").alias("watched"))
    return per_minute.select(F.timestamp_seconds(F.col("minute") * 60).alias("window_start"), "viewers", (F.col("watched") / MINUTE).alias("avg_viewers"))


def comment_floods(comments: DataFrame, gap: str = FLOOD_GAP, least: int = FLOOD_COMMENTS) -> DataFrame:
    """first_seq, user_id, text, flood_start, flood_end, comments: runs of one viewer's equal comments.

    In a run each comment comes at most ``gap`` after the one before, and a run
    of ``least`` comments is a flood. ``comments`` is read twice: once without
    the texts, to find the floods, and once for the texts of these.
    """
    # The length keeps apart pairs that would read the same when joined.
    pair = F.concat(F.length("user_id").cast("string"), F.lit(" "), F.col("user_id"), F.col("text"))
    rows = comments.select(F.sha2(pair.cast("binary"), 256).alias("pair"), F.unix_micros("arrival_ts").alias("at"), "seq")
    steps = previous_in_group(rows, "pair", ["at", "seq"], ["at"])
    begins = F.col("prev_at").isNull() | (F.col("at") - F.col("prev_at") > _micros(gap))
    runs = last_marked(steps.select("pair", "at", "seq", begins.alias("begins")), "pair", ["at", "seq"], "begins", ["seq"])
    floods = runs.groupBy(F.col("last_seq").alias("seq")).agg(F.max("at").alias("end"), F.count("*").alias("comments")).where(F.col("comments") >= least)
    # Parsed payloads look far smaller to the optimizer than they are, so it would broadcast every comment.
    return floods.join(comments.hint("merge"), "seq").select(
        F.col("seq").alias("first_seq"), "user_id", "text", F.col("arrival_ts").alias("flood_start"), F.timestamp_micros("end").alias("flood_end"), "comments"
    )


def gift_funnel(events: DataFrame) -> DataFrame:
    """day, viewers, reacted, gave, median_wait_s: what became of the viewers who first joined on each day.

    A viewer reacts with the first like or comment after the first join, and
    gives with the first gift after that; the wait runs from joining to giving.
    """
    order = ["at", "seq"]
    rows = events.where(F.col("user_id").isNotNull() & _of_type("user_join", "like", "comment", "send_gift"))
    rows = rows.select("user_id", F.unix_micros("arrival_ts").alias("at"), "seq", "event_type")
    # Rows with a join before them, then among these the gifts with a reaction before them.
    entered = last_marked(rows.withColumn("joins", _of_type("user_join")), "user_id", order, "joins", ["seq"]).where(F.col("last_seq").isNotNull())
    reacts = _of_type("like", "comment")
    reached = last_marked(entered.select(*rows.columns, reacts.alias("reacts")), "user_id", order, "reacts", ["seq"])
    gives = _of_type("send_gift") & F.col("last_seq").isNotNull()
    viewers = reached.groupBy("user_id").agg(
        F.min(F.when(_of_type("user_join"), F.col("at"))).alias("entered"),
        F.max("reacts").alias("reacted"),
        F.min(F.when(gives, F.col("at"))).alias("gave"),
    )
    viewers = viewers.select(utc_day(F.timestamp_micros("entered")).alias("day"), "reacted", (F.col("gave") - F.col("entered")).alias("wait"))
    days = viewers.groupBy("day").agg(F.count("*").alias("viewers"), F.count_if("reacted").alias("reacted"), F.count("wait").alias("gave"))
    return days.join(_median_by_day(viewers.where(F.col("wait").isNotNull())), "day", "left").select(
        "day", "viewers", "reacted", "gave", (F.col("median") / 1_000_000).alias("median_wait_s")
    )


def _median_by_day(waits: DataFrame) -> DataFrame:
    """day, median: exact, from running counts over the sorted values, so that a day of any size is spread over tasks."""
    counts = waits.groupBy("day", "wait").agg(F.count("*").alias("upto"))
    ranked = running_sum(counts, ["day", "wait"], ["upto"])
    # One row per calendar day.
    ends = ranked.groupBy("day").agg(F.max("upto").alias("last"))
    ends = ends.withColumn("before", F.coalesce(F.lag("last").over(Window.orderBy("day")), F.lit(0)))
    place, n = F.col("upto") - F.col("before"), F.col("last") - F.col("before")
    # The same value twice where the number is odd, else the two beside the middle.
    low, high = (F.min(F.when(place * 2 >= n + more, F.col("wait"))) for more in (0, 1))
    return ranked.join(F.broadcast(ends), "day").groupBy("day").agg(((low + high) / 2).alias("median"))


def highlight_clips(events: DataFrame, clips: int = CLIPS, distance: str = CLIP_DISTANCE) -> DataFrame:
    """day, rank, clip_start, viewers, likes, comments, gifts: each day's minutes in which the most viewers reacted.

    The best minute is taken first, then always the best of those that start
    at least ``distance`` from every one taken; of equal minutes the earliest.
    """
    acts = events.where(F.col("user_id").isNotNull() & _of_type("like", "comment", "send_gift"))
    minutes = acts.groupBy(_minute(F.unix_micros("arrival_ts")).alias("minute")).agg(
        F.count_distinct("user_id").alias("viewers"),
        *[F.count_if(_of_type(t)).alias(name) for t, name in (("like", "likes"), ("comment", "comments"), ("send_gift", "gifts"))],
    )
    start = F.timestamp_seconds(F.col("minute") * 60)
    entry = F.struct((-F.col("viewers")).alias("order"), "minute", start.alias("clip_start"), "viewers", "likes", "comments", "gifts")
    # A day has 1,440 minutes at most.
    days = minutes.groupBy(utc_day(start).alias("day")).agg(F.array_sort(F.collect_list(entry)).alias("best"))
    apart = duration_seconds(distance) / 60

    def take(taken: Column, minute: Column) -> Column:
        free = F.forall(taken, lambda t: F.abs(t["minute"] - minute["minute"]) >= apart)
        return F.when((F.size(taken) < clips) & free, F.array_append(taken, minute)).otherwise(taken)

    taken = F.aggregate("best", F.filter("best", lambda _: F.lit(False)), take)
    ranked = days.select("day", F.posexplode(taken).alias("place", "m"))
    return ranked.select("day", (F.col("place") + 1).alias("rank"), *[f"m.{c}" for c in ("clip_start", "viewers", "likes", "comments", "gifts")])
