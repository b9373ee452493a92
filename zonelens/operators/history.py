"""What was known at earlier moments, replayed from the arrival of each version of a report."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelens.functions.numeric import ratio
from zonelens.functions.timeparts import as_date, parse_time_flexible, week_index, week_start
from zonelens.operators.panel import STUDY_END, STUDY_START, in_study, week_calendar, weekly_counts
from zonelens.operators.quality import latest_reports, merged_parts, version_key
from zonelens.operators.spatial import assign_zones
from zonelens.session import dealt, stored
from zonelens.sources.committed import append, commit_notes, committed_paths, latest_commit, publish


def reporting_completeness(reports: DataFrame, start=STUDY_START, end=STUDY_END, weeks_later: int = 8) -> DataFrame:
    """Each study week's incidents as known one to ``weeks_later`` weeks after it began, beside the final number.

    A report counts in the week of its version that is current at the moment asked about.  Of the versions that arrive
    between two moments only the last matters, so an id has at most one row per week however often it is sent.  Each
    of these rows holds from its arrival to the next one's, and one pass over them gives every moment.
    """
    arrived = week_index("received_at", start)  # the first moment after the arrival is as many weeks from the start
    versions = dealt(reports.where("acci_id is not null"), "acci_id").select("acci_id", F.coalesce(F.greatest(arrived, F.lit(1)), F.lit(2**30)).alias("since"), version_key().alias("version"))
    versions = versions.groupBy("acci_id", "since").agg(F.max("version").alias("version"))
    order = Window.partitionBy("acci_id").orderBy("since")
    held = versions.select("since", F.lead("since").over(order).alias("until"), F.max("version").over(order).alias("version"))
    held = held.withColumn("week_index", week_index(parse_time_flexible("version.acci_time"), start)).where(in_study(start, end))

    def later(moment: str):
        return F.least(F.greatest(F.col(moment) - F.col("week_index") + 1, F.lit(1)), F.lit(weeks_later + 1))

    spans = stored(held.groupBy("week_index", later("since").alias("first"), F.when(F.col("until").isNull(), F.lit(weeks_later + 1)).otherwise(later("until")).alias("end"),
                         F.col("until").isNull().alias("final")).agg(F.count("*").alias("n")), "held-spans")
    final = spans.where("final").groupBy("week_index").agg(F.sum("n").alias("final_count"))
    known = spans.where("first < end").withColumn("weeks_later", F.explode(F.expr("sequence(first, end - 1)"))).groupBy(
        "week_index", "weeks_later").agg(F.sum("n").alias("known_count"))
    grid = week_calendar(reports.sparkSession, start, end).withColumn("weeks_later", F.explode(F.sequence(F.lit(1), F.lit(weeks_later))))
    counts = grid.join(known, ["week_index", "weeks_later"], "left").join(final, "week_index", "left").fillna(0, ["known_count", "final_count"])
    as_of = F.date_add(F.lit(as_date(start)), 7 * (F.col("week_index") + F.col("weeks_later") - 1)).cast("timestamp_ntz")
    return counts.select("week_index", "weeks_later", as_of.alias("as_of"), "known_count", "final_count", ratio("known_count", "final_count").alias("completeness"))


def deliver_reports(batch: DataFrame, root: str, batch_id: str) -> None:
    """Add a batch of delivered rows to the reports behind the panel at ``root``; one delivered before changes nothing."""
    if batch_id not in commit_notes(batch.sparkSession, f"{root}/reports"):
        append(latest_reports(batch), f"{root}/reports", note=batch_id)


def refresh_panel(spark: SparkSession, root: str, zones, start=STUDY_START, end=STUDY_END) -> DataFrame:
    """Bring the panel at ``root`` up to date with all deliveries and return its cells above 0.

    The panel names the parts of the reports that it covers.  Only ids in later parts are looked at: their earlier version leaves
    its zone and week, and the current one enters its own.  So neither the order nor the batches of the deliveries matter,
    and a run that stopped half-way is done again.
    """
    last = latest_commit(spark, f"{root}/panel")
    parts, covered = committed_paths(spark, f"{root}/reports"), json.loads(last.note) if last else []
    new = [p for p in parts if p not in covered]
    if new:
        arrived = merged_parts(spark, f"{root}/reports", new)
        if len(new) > 1:
            arrived = stored(arrived, "arrived")
        now, left = arrived, None
        if covered:
            before = stored(merged_parts(spark, f"{root}/reports", covered, arrived.select("acci_id")), "before")
            both = before.union(arrived.select(before.columns))
            now, left = latest_reports(both), before
        changed = weekly_counts(assign_zones(now, zones), start=start, end=end)
        if covered:
            gone = weekly_counts(assign_zones(left, zones), start=start, end=end)
            changed = changed.union(gone.withColumn("accident_count", -F.col("accident_count"))).union(spark.read.parquet(last.folder))
        panel = changed.groupBy("community", "week_index").agg(F.sum("accident_count").alias("accident_count")).where("accident_count > 0")
        publish(panel, f"{root}/panel", note=json.dumps(parts))
    return spark.read.parquet(latest_commit(spark, f"{root}/panel").folder)


def panel_changes(published: DataFrame, revised: DataFrame, start=STUDY_START) -> DataFrame:
    """The zone-weeks whose count differs between two panels; a cell that one lacks counts 0 there."""
    keys = ["community", "week_index"]
    both = published.withColumnRenamed("accident_count", "published_count").join(
        revised.withColumnRenamed("accident_count", "revised_count"), keys, "full").fillna(0, ["published_count", "revised_count"])
    return both.where("published_count != revised_count").select(
        *keys, week_start("week_index", as_date(start)).alias("week_start"), "published_count", "revised_count")
