"""Sessions from raw events, and the daily traffic report built on them.

A session is a run of one user's events with no pause longer than the gap.
The plan never gathers one user's whole event history into a task: the
event-level window runs over one user's one time bucket (an hour by
default), and the per-user window only sees segment summaries, whose number
is bounded by elapsed time rather than by event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.values import value_of

EVENT_KINDS = ["view", "click", "signup", "purchase", "error"]


def clean_events(events: DataFrame) -> DataFrame:
    """Events with a user and a time, one row per event id."""
    return events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).dropDuplicates(["event_id"])


def sessionize(events: DataFrame, gap_minutes: int = 30, bucket: str = "hour") -> DataFrame:
    """Sessions per user, numbered 1.. in time order; a pause longer than ``gap_minutes`` starts a new one.

    Events are cut into segments inside each (user, bucket): a segment ends
    where the pause to the next event of the bucket exceeds the gap.  Segments
    are few (at most the user's sessions plus active buckets, however many
    events there are) and are then chained per user: a segment opens a session
    unless it starts within the gap of the previous segment's end.  The events
    are read and shuffled once; only segments cross the second shuffle.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    ev = clean_events(events).withColumn("_b", F.date_trunc(bucket, "ts"))
    inner = Window.partitionBy("user_id", "_b").orderBy("ts", "event_id")
    prev = F.lag("ts").over(inner)
    ev = ev.withColumn("_cut", (prev.isNotNull() & (F.col("ts") > prev + gap)).cast("int"))
    ev = ev.withColumn("_seg", F.sum("_cut").over(inner.rowsBetween(Window.unboundedPreceding, 0)))
    segments = ev.groupBy("user_id", "_b", "_seg").agg(
        F.min("ts").alias("_start"), F.max("ts").alias("_end"), F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("event_type") == "purchase", 1)).alias("_p"))
    user = Window.partitionBy("user_id").orderBy("_b", "_seg")
    before = F.lag("_end").over(user)
    segments = segments.withColumn("_opens", (before.isNull() | (F.col("_start") > before + gap)).cast("int"))
    segments = segments.withColumn(
        "session_no", F.sum("_opens").over(user.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return segments.groupBy("user_id", "session_no").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
        F.sum("_n").alias("n_events"), F.sum("_p").alias("n_purchases"))


def traffic_report(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Daily traffic report built from raw events: sessions, users, events by type, purchases and revenue.

    Sessions come from ``sessionize`` and are counted on the day they start;
    conversion is the share of sessions with at least one purchase.
    """
    sessions = sessionize(events, gap_minutes)
    per_session = sessions.groupBy(F.to_date("session_start").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("n_purchases") > 0, 1)).alias("converting_sessions"))
    per_event = clean_events(events).groupBy(F.to_date("ts").alias("date")).agg(
        F.countDistinct("user_id").alias("users"),
        *[F.count(F.when(F.col("event_type") == k, 1)).alias(f"{k}_events") for k in EVENT_KINDS],
        F.sum(F.when(F.col("event_type") == "purchase", F.col("value"))).alias("revenue"))
    out = per_event.join(per_session, "date", "left")
    return out.withColumn("conversion", F.when(F.col("sessions") > 0,
                                               F.col("converting_sessions") / F.col("sessions")))


#: Buckets of the distinct-user sketches as a power of two; the standard error is 0.8 %.
SKETCH_BITS = 14


def daily_users(events: DataFrame) -> DataFrame:
    """Per day and event type: events, value of purchases and a sketch of the users, which later steps merge."""
    return clean_events(events).groupBy(F.to_date("ts").alias("day"), "event_type").agg(
        F.count("*").alias("events"), F.sum(F.when(F.col("event_type") == "purchase", F.col("value"))).alias("revenue"),
        F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"))


def active_users(events: DataFrame) -> DataFrame:
    """Distinct users of each day and of the 7 and 28 days up to it, per event type and for ``all`` types together.

    Each day's sketch is merged into the 28 windows that hold it, so events are read once.
    """
    seen = events.filter("user_id IS NOT NULL AND ts IS NOT NULL").groupBy(F.to_date("ts").alias("seen"), "event_type").agg(
        F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"))
    last = value_of(events.filter("user_id IS NOT NULL").agg(F.max(F.to_date("ts"))))
    types = F.when(F.col("event_type").isNull(), F.array(F.lit("all"))).otherwise(F.array(F.col("event_type"), F.lit("all")))
    windows = seen.select("seen", "users", F.explode(types).alias("event_type")).select(
        "*", F.explode(F.sequence("seen", F.least(F.date_add("seen", 27), last))).alias("day"))

    def users(days: int) -> Column:
        inside = F.when(F.datediff("day", "seen") < days, F.col("users"))
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(inside)), F.lit(0)).cast("long").alias(f"users_{days}")

    return windows.groupBy("day", "event_type").agg(users(1), users(7), users(28))


def traffic_shapes(events: DataFrame) -> DataFrame:
    """The traffic report in all its shapes: per day, month or the whole time, each by event type and in total.

    ``period`` names the shape, ``start`` its first day, and ``event_type`` is ``all`` in totals.
    Events are read once; users of longer periods come from merged daily sketches.
    """
    daily = daily_users(events).withColumn("month", F.trunc("day", "month")).withColumn("kind", F.coalesce("event_type", F.lit("(none)")))
    report = daily.groupingSets([["day", "kind"], ["day"], ["month", "kind"], ["month"], ["kind"], []], "day", "month", "kind").agg(
        F.grouping("day").alias("no_day"), F.grouping("month").alias("no_month"), F.grouping("kind").alias("total"),
        F.sum("events").alias("events"), F.sum("revenue").alias("revenue"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))
    period = F.when(F.col("no_day") == 0, "day").when(F.col("no_month") == 0, "month").otherwise("all")
    return report.filter("events IS NOT NULL").select(
        period.alias("period"), F.coalesce("day", "month").alias("start"), F.when(F.col("total") == 1, "all").otherwise(F.col("kind")).alias("event_type"),
        "events", "users", "revenue")
