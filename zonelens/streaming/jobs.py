"""Streaming jobs over delivered incident reports.

Each job reads reports as a file stream, keeps its state in a checkpoint
folder, and after every micro-batch publishes its result table as a new commit
(see ``zonelens.sources.committed``).  A stopped job restarts from its
checkpoint: batches already committed are not counted again, and a batch that
was cut short is run again and replaces its own output.  No watermark drops
late incidents: the zone-week and hour-of-day states are bounded by zones,
weeks, dates and hours, not by the number of reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.functions.timeparts import micros_between, parse_time_flexible
from zonelens.operators.panel import STUDY_END, STUDY_START, in_study, with_week
from zonelens.operators.profiles import hourly_profile
from zonelens.operators.spatial import ZoneIndex, assign_zones
from zonelens.session import stored
from zonelens.sources.committed import append, latest_commit, publish, read_all, read_latest


def _run(query_writer, checkpoint: str, available_now: bool = True, processing_time: str | None = None):
    w = query_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def zone_week_counts_stream(reports: DataFrame, features, out_root: str, start=STUDY_START, end=STUDY_END,
                            available_now: bool = True):
    """Keep zone-week counts current as reports stream in; late records always count.

    The stream is zoned by a stream-static join with the broadcast zone index,
    bucketed into study weeks and counted.  The complete count table (at most
    zones x weeks rows) is published after each batch.
    """
    index = features if isinstance(features, ZoneIndex) else ZoneIndex.build(features)
    zoned = assign_zones(reports, index)
    counted = with_week(zoned, start).where(in_study(start, end))
    counts = counted.groupBy("community", "week_index").agg(F.count("acci_id").alias("accident_count"))

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        publish(batch, f"{out_root}/counts")

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish_batch)
    return _run(writer, f"{out_root}/_checkpoint", available_now)


def zone_week_counts_result(spark: SparkSession, out_root: str, start=STUDY_START) -> DataFrame:
    from zonelens.functions.timeparts import week_start
    counts = read_latest(spark, f"{out_root}/counts")
    return counts.where(F.col("accident_count") > 0).select(
        "community", F.col("week_index").cast("int"), week_start("week_index", start).alias("week_start"),
        F.col("accident_count").cast("long"),
    )


def hourly_profile_stream(reports: DataFrame, out_root: str, available_now: bool = True):
    """Maintain the weekday/weekend hourly profile as reports stream in.

    State: parsed reports per (date, hour), complete mode (bounded by the
    calendar).  After each batch the profile is recomputed from that state and
    published.
    """
    from zonelens.functions.timeparts import parse_time_strict
    t = parse_time_strict("acci_time")
    cells = reports.select(t.alias("_t")).where(F.col("_t").isNotNull()).groupBy(
        F.to_date("_t").alias("incident_date"), F.hour("_t").cast("int").alias("hour")
    ).agg(F.count("*").alias("n"))

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        from zonelens.functions.timeparts import day_type
        typed = batch.withColumn("day_type", day_type(F.col("incident_date")))
        days = typed.groupBy("day_type").agg(F.count_distinct("incident_date").alias("days"))
        counts = typed.groupBy("day_type", "hour").agg(F.sum("n").alias("incident_count"))
        profile = counts.join(F.broadcast(days), "day_type").select(
            "day_type", "hour", "incident_count", "days",
            (F.col("incident_count") / F.col("days")).alias("avg_incidents"),
        )
        publish(profile, f"{out_root}/profile")

    writer = cells.writeStream.outputMode("complete").foreachBatch(publish_batch)
    return _run(writer, f"{out_root}/_checkpoint", available_now)


def hourly_profile_result(spark: SparkSession, out_root: str) -> DataFrame:
    return read_latest(spark, f"{out_root}/profile")


WINDOW_COUNTS = "window_start timestamp_ntz, records long, late_records long, unparsed_records long"
COUNTS = ["records", "late_records", "unparsed_records"]


def arrival_lateness_stream(reports: DataFrame, out_root: str, available_now: bool = True):
    """Per one-hour arrival window: records, records over a day late, records with unreadable times.

    Windows are tumbling on ``received_at``.  A window is emitted by the batch that passes its end.  Files may
    arrive in any order and no record is too late to count: a window that grows after its end is emitted again, with its new
    counts.  The running counts, one row for each hour so far, are published after every batch.  Records without a time
    of arrival belong to no window.
    """
    t = parse_time_flexible("acci_time")
    late = micros_between(t, F.col("received_at")) > F.lit(86400 * 1_000_000)
    hour = F.to_date("received_at").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour("received_at"))

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        spark, before = batch.sparkSession, latest_commit(batch.sparkSession, f"{out_root}/running")
        if before and before.note == str(batch_id):
            return  # counted before a stop
        counts = batch.groupBy(hour.alias("window_start")).agg(
            F.count("*").alias("records"), F.count_if(F.coalesce(late, F.lit(False))).alias("late_records"),
            F.count_if(t.isNull()).alias("unparsed_records"), F.max("received_at").alias("seen_until"))
        touched = stored(counts, "arrivals").withColumn("grown", F.lit(True))
        end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
        parts, news = touched, F.lit(True)
        if before:
            running = spark.read.parquet(before.folder)
            parts = touched.unionByName(running.withColumn("grown", F.lit(False)))
            news = F.col("grown") | (end > running.agg(F.max("seen_until")).scalar())
        totals = parts.groupBy("window_start").agg(*(F.sum(c).alias(c) for c in COUNTS), F.max("seen_until").alias("seen_until"), F.max("grown").alias("grown"))
        closed = totals.where((end <= parts.agg(F.max("seen_until")).scalar()) & news)
        append(closed.select("window_start", *COUNTS), f"{out_root}/windows", note=str(batch_id))
        publish(totals.drop("grown"), f"{out_root}/running", note=str(batch_id))

    writer = reports.writeStream.foreachBatch(count_batch)
    return _run(writer, f"{out_root}/_checkpoint", available_now)


def close_arrival_windows(spark: SparkSession, out_root: str) -> None:
    """Emit the windows that are still open, for a stream that has ended."""
    last = latest_commit(spark, f"{out_root}/running")
    if last:
        running = spark.read.parquet(last.folder)
        seen = running.agg(F.max("seen_until")).scalar()
        still_open = running.where(F.col("window_start") + F.expr("INTERVAL 1 HOUR") > seen)
        append(still_open.select("window_start", *COUNTS), f"{out_root}/windows", note=f"end after {last.note}")


def arrival_lateness_result(spark: SparkSession, out_root: str) -> DataFrame:
    """The windows emitted so far; of a window emitted several times the last, which has the most records."""
    emitted = read_all(spark, f"{out_root}/windows", WINDOW_COUNTS)
    return emitted.groupBy("window_start").agg(F.max(F.struct(*COUNTS)).alias("last")).select("window_start", "last.*")
