"""Data-quality jobs on delivered incident reports: validation, quarantine,
repeated deliveries, merging to the current report, name keys and categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelens.functions.text import name_key, strip_space
from zonelens.functions.timeparts import micros_between, month_of, parse_time_flexible, parse_time_strict
from zonelens.session import dealt

REPORT_COLUMNS = ["acci_id", "acci_time", "acci_name", "acci_x", "acci_y", "category", "received_at", "source_file"]
CONTENT_COLUMNS = ["acci_time", "acci_name", "acci_x", "acci_y", "category"]


def validation_reason():
    """The first failed check of a delivered row, or null when it passes."""
    return (
        F.when(F.col("acci_id").isNull(), F.lit("missing_id"))
        .when(parse_time_flexible("acci_time").isNull(), F.lit("bad_time"))
        .when(F.col("acci_x").isNull() | F.col("acci_y").isNull(), F.lit("missing_point"))
    )


def typed_reports(reports: DataFrame) -> DataFrame:
    """Rows that pass validation, typed: id, parsed time, name, category, lat, lon, arrival."""
    passed = reports.where(validation_reason().isNull())
    return passed.select(
        "acci_id", parse_time_flexible("acci_time").alias("incident_time"), "acci_name", "category",
        F.col("acci_x").alias("lat"), F.col("acci_y").alias("lon"), "received_at", "source_file",
    )


def quarantined_reports(reports: DataFrame) -> DataFrame:
    """Rows that fail validation, unchanged, with the reason."""
    reason = validation_reason()
    return reports.select(*REPORT_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def ingest_reports(reports: DataFrame, typed_root: str, quarantine_root: str) -> tuple[str, str]:
    """Publish the typed incident table and the quarantine table; every row lands in exactly one."""
    from zonelens.sources.committed import publish
    return publish(typed_reports(reports), typed_root), publish(quarantined_reports(reports), quarantine_root)


def strict_time_offenders(reports: DataFrame, time_col: str = "acci_time") -> DataFrame:
    """Distinct time texts (null included) that fail the strict day-first parse, with row counts."""
    bad = reports.where(parse_time_strict(time_col).isNull())
    return bad.groupBy(time_col).agg(F.count("*").alias("rows"))


def duplicate_audit(reports: DataFrame) -> DataFrame:
    """One row: total rows, null ids, exact repeats, repeated ids and ids whose versions disagree.

    Distinct rows are counted per id first (map-side combined), so a hot id
    never gathers its rows in one task.
    """
    distinct_rows = reports.groupBy(*REPORT_COLUMNS).agg(F.count("*").alias("_n"))
    per_id = distinct_rows.groupBy("acci_id").agg(
        F.sum("_n").alias("_rows"), F.count("*").alias("_distinct"),
        F.count_distinct(F.struct(*CONTENT_COLUMNS)).alias("_contents"),
    )
    has_id = F.col("acci_id").isNotNull()
    return per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(~has_id, F.col("_rows"))), F.lit(0)).cast("long").alias("null_ids"),
        F.coalesce(F.sum("_rows") - F.sum("_distinct"), F.lit(0)).cast("long").alias("exact_repeats"),
        F.count_if(has_id & (F.col("_rows") >= 2)).cast("long").alias("repeated_ids"),
        F.count_if(has_id & (F.col("_contents") > 1)).cast("long").alias("conflicting_ids"),
    )


def version_key():
    """Order of versions of one report: later arrival, then the tie-break columns; null lowest."""
    return F.struct("received_at", "source_file", "acci_time", "acci_name", "category", "acci_x", "acci_y")


def latest_reports(reports: DataFrame) -> DataFrame:
    """One current row per report id: the greatest version, plus the number of versions.

    ``max`` over the version struct is associative and commutative, so merging
    batches in any split or order gives the one-pass result.  The rows of a large table are dealt out by id
    before they are sorted, once, in parts whose size does not grow with the table.
    """
    keyed = dealt(reports.where(F.col("acci_id").isNotNull()), "acci_id").select("acci_id", version_key().alias("_k"), F.lit(1).alias("_v"))
    return merge_versions(keyed)


def merge_versions(keyed: DataFrame) -> DataFrame:
    best = keyed.groupBy("acci_id").agg(F.max("_k").alias("_k"), F.sum("_v").alias("versions"))
    return best.select(
        "acci_id", "_k.acci_time", "_k.acci_name", "_k.acci_x", "_k.acci_y", "_k.category",
        "_k.received_at", "_k.source_file", F.col("versions").cast("long"),
    )


def upsert_current_reports(batch: DataFrame, table_root: str, batch_id: str) -> DataFrame:
    """Merge a batch of delivered rows into the current-reports table at ``table_root``.

    The caller names each batch, and a batch merged before changes nothing when it comes again.  A
    batch may hold any rows, also part of a file.  Only the batch's own ids are written: its greatest versions are
    appended, and readers merge all parts, which gives the one-pass result for any split and order.
    """
    from zonelens.sources.committed import append, commit_notes
    spark = batch.sparkSession
    if batch_id not in commit_notes(spark, table_root):
        append(latest_reports(batch), table_root, note=batch_id)
    return current_reports(spark, table_root)


def current_reports(spark, table_root: str) -> DataFrame:
    """The current-reports table as last committed; merges the parts that batches have appended."""
    from zonelens.sources.committed import committed_paths
    return merged_parts(spark, table_root, committed_paths(spark, table_root))


def merged_parts(spark, table_root: str, paths: list[str], only: DataFrame | None = None) -> DataFrame:
    """One current row per report id from some parts of a table to which current reports were appended.

    Each delivery has one row per id, so one part alone is read as it is unless it was merged from several.  With ``only``, a frame
    of ids, the others are left out before anything is merged.
    """
    from zonelens.sources.committed import compacted_paths
    parts = spark.read.parquet(*paths)
    if only is not None:
        parts = parts.join(only, "acci_id", "left_semi")
    if len(paths) == 1 and paths[0] not in compacted_paths(spark, table_root):
        return parts
    return merge_versions(dealt(parts, "acci_id").select("acci_id", version_key().alias("_k"), F.col("versions").alias("_v")))


def normalized_names(reports: DataFrame, name_col: str = "acci_name") -> DataFrame:
    """Incident rows per normalised name, with the number of raw spellings."""
    return reports.groupBy(name_key(name_col).alias("name_key")).agg(
        F.count("*").alias("incidents"), F.count_distinct(name_col).alias("spellings")
    )


RULES_PER_EXPRESSION = 500


def categorize(reports: DataFrame, rules: DataFrame, name_col: str = "acci_name", default: str = "Other") -> DataFrame:
    """Add ``rule_id`` and ``derived_category`` from the keyword rules.

    A rule matches when its keyword is a substring of the lower-cased name; the
    smallest (priority, rule_id) wins.  The rule table is written by people, so it
    is compiled into ordered CASE expressions, with no join.
    """
    ordered = rules.orderBy("priority", "rule_id").collect()
    lowered = F.lower(F.col(name_col))
    winners = []
    for k, r in enumerate(ordered):
        cond = F.locate(r["keyword"], lowered) > 0 if r["keyword"] else lowered.isNotNull()
        if k % RULES_PER_EXPRESSION:
            winners[-1] = winners[-1].when(cond, F.lit(r["rule_id"]))
        else:
            winners.append(F.when(cond, F.lit(r["rule_id"])))
    rule_id = F.coalesce(*winners, F.lit(None)).cast("long")
    labels = F.create_map(*[x for r in ordered for x in (F.lit(r["rule_id"]), F.lit(r["label"]))]) if ordered else None
    out = reports.withColumn("rule_id", rule_id)
    label = F.try_element_at(labels, F.col("rule_id")) if labels is not None else F.lit(None).cast("string")
    return out.withColumn("derived_category", F.coalesce(label, F.lit(default)))


def category_disagreement(reports: DataFrame, rules: DataFrame) -> DataFrame:
    """(stored, derived) category pairs that differ, with their row counts."""
    derived = categorize(reports.where(F.col("category").isNotNull()), rules)
    differ = derived.where(F.col("category") != F.col("derived_category"))
    return differ.groupBy("category", "derived_category").agg(F.count("*").alias("rows"))


def delay_rows(reports: DataFrame) -> DataFrame:
    """Parsed rows with ``delay`` = arrival minus incident time, in seconds, and the incident month."""
    t = parse_time_flexible("acci_time")
    rows = reports.select(t.alias("_t"), "received_at").where(F.col("_t").isNotNull())
    delay = micros_between(F.col("_t"), F.col("received_at"))
    return rows.select(month_of("_t").alias("month"), (delay / F.lit(1e6)).alias("delay"))


def delay_summary(reports: DataFrame, late_seconds: int = 86400) -> DataFrame:
    rows = delay_rows(reports)
    return rows.groupBy("month").agg(
        F.count("*").alias("rows"), F.count_if(F.col("delay") > late_seconds).alias("late_rows"),
        F.avg("delay").alias("mean_delay_seconds"), F.max("delay").alias("max_delay_seconds"),
    )


def parse_calendar(calendar: DataFrame) -> DataFrame:
    """Typed event spans: strict parse of both ends, duration in minutes and validity."""
    start, end = parse_time_strict("start_text"), parse_time_strict("end_text")
    rows = calendar.select("event", start.alias("start_time"), end.alias("end_time"), "traffic_impact")
    minutes = F.floor(micros_between(F.col("start_time"), F.col("end_time")) / F.lit(60_000_000)).cast("long")
    return rows.select(
        "event", "start_time", "end_time", minutes.alias("duration_minutes"),
        F.coalesce(F.col("end_time") >= F.col("start_time"), F.lit(False)).alias("valid"), "traffic_impact",
    )


def event_incidents(reports: DataFrame, calendar: DataFrame) -> DataFrame:
    """Incidents during each valid calendar event, with the rate per hour of the event.

    Events are spread over the dates they span and joined to incidents on the
    date (an equi-join), then the exact time test runs; no range join or nested
    loop is planned.  Events without incidents keep a zero row.
    """
    events = parse_calendar(calendar).where("valid").select("event", "start_time", "end_time").distinct()
    days = events.select(
        "event", "start_time", "end_time",
        F.explode(F.sequence(F.to_date("start_time"), F.to_date("end_time"))).alias("_d"),
    )
    t = parse_time_strict("acci_time")
    incidents = reports.select(t.alias("_t")).where(F.col("_t").isNotNull()).withColumn("_d", F.to_date("_t"))
    per_day = incidents.groupBy("_d", "_t").agg(F.count("*").alias("_n"))
    joined = per_day.join(days, "_d").where((F.col("_t") >= F.col("start_time")) & (F.col("_t") <= F.col("end_time")))
    counts = joined.groupBy("event", "start_time", "end_time").agg(F.sum("_n").alias("incidents"))
    out = events.join(counts, ["event", "start_time", "end_time"], "left")
    hours = micros_between(F.col("start_time"), F.col("end_time")) / F.lit(3600e6)
    return out.select(
        "event", "start_time", "end_time", F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"),
        (F.coalesce("incidents", F.lit(0)) / (hours + F.lit(1.0 / 60))).alias("incidents_per_hour"),
    )


def event_uplift(reports: DataFrame, calendar: DataFrame) -> DataFrame:
    """Incidents per hour of each valid calendar event against the same hours of the weeks around it.

    The event's span is moved by the fewest whole weeks that avoid an overlap, once back and once ahead.  Dates
    without any incident are gaps in the data, so their hours count nowhere.  Rates without hours are null.
    """
    keys = ["event", "start_time", "end_time"]
    events = parse_calendar(calendar).where("valid").select(*keys, (F.floor(F.col("duration_minutes") / 10080) + 1).alias("weeks")).distinct()
    spans = events.select(*keys, F.explode(F.array(F.lit(0), -F.col("weeks"), F.col("weeks"))).alias("moved")).select(
        *keys, "moved", *(F.expr(f"{c}_time + make_dt_interval(CAST(7 * moved AS INT))").alias(c) for c in ("start", "end")))
    days = spans.withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))))
    first = F.greatest(F.col("start"), F.col("day").cast("timestamp_ntz"))
    last = F.least(F.expr("end + INTERVAL '1' MINUTE"), F.date_add("day", 1).cast("timestamp_ntz"))
    times = reports.select(parse_time_strict("acci_time").alias("time")).where("time is not null").groupBy("time").agg(
        F.count("*").alias("n")).withColumn("day", F.to_date("time"))
    per_day = days.withColumn("hours", micros_between(first, last) / F.lit(3600e6)).join(times, "day", "left").groupBy(
        *keys, "moved", "day").agg(F.sum(F.when(F.col("time").between(F.col("start"), F.col("end")), F.col("n"))).alias("n"),
                                   F.max(F.when(F.col("time").isNotNull(), F.col("hours"))).alias("hours"))
    during = F.col("moved") == 0
    sums = per_day.groupBy(*keys).agg(*(
        F.coalesce(F.sum(F.when(side, F.col(c))), F.lit(0)).alias(f"{kind}{c}")
        for kind, side in (("", during), ("base_", ~during)) for c in ("n", "hours")))
    rates = sums.select(
        *keys, F.col("n").alias("incidents"), F.try_divide("n", "hours").alias("incidents_per_hour"),
        F.col("base_n").alias("baseline_incidents"), F.try_divide("base_n", "base_hours").alias("baseline_per_hour"))
    return rates.withColumn("uplift", F.try_divide("incidents_per_hour", "baseline_per_hour"))


def text_profile(rows: DataFrame) -> DataFrame:
    """Faults that show before any value is parsed, per column of a table of text columns.

    Returns column_pos (from 0), column_name, rows, missing (null), blank (empty or white space only), padded (other values with
    white space around them), distinct_values and numeric (decimal numbers).  Values are counted once each before they are
    looked at, all columns in one pass.
    """
    names = rows.columns
    cells = F.explode(F.array(*(F.struct(F.lit(i).alias("column_pos"), F.col(f"`{c}`").alias("value")) for i, c in enumerate(names))))
    values = rows.select(cells.alias("cell")).select("cell.*").groupBy("column_pos", "value").agg(F.count("*").alias("n"))
    bare = strip_space("value")
    tests = {"missing": F.col("value").isNull(), "blank": bare == "", "padded": (bare != "") & (bare != F.col("value")),
             "numeric": F.col("value").rlike(r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z")}
    counts = values.groupBy("column_pos").agg(F.sum("n").alias("rows"), F.count("value").alias("distinct_values"),
                                              *(F.sum(F.when(t, F.col("n")).otherwise(0)).alias(c) for c, t in tests.items()))
    columns = rows.sparkSession.createDataFrame(list(enumerate(names)), "column_pos int, column_name string")
    measures = ["rows", "missing", "blank", "padded", "distinct_values", "numeric"]
    return columns.join(counts, "column_pos", "left").fillna(0, measures).select("column_pos", "column_name", *measures)
