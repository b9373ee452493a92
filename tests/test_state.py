from pyspark.sql import functions as F

from frames import diff, rows_of
from zonelens.operators import quality
from zonelens.operators.components import connected_components
from zonelens.plans import queries
from zonelens.sources import committed, read_table


def test_results_follow_a_replaced_table(spark, small, scratch):
    reports = read_table(spark, small, "incident_reports")
    for rows in (reports, reports.where("acci_id like '%1'")):
        rows.write.mode("overwrite").parquet(f"{scratch}/incident_reports.parquet")
        assert diff(rows_of(queries.latest_incident_reports(spark, scratch)), rows_of(quality.latest_reports(rows))) is None


def test_commits_are_numbered_and_the_last_one_wins(spark, scratch):
    for value in (3, 1, 2):
        committed.publish(spark.range(value), scratch)
    assert committed.read_latest(spark, scratch).count() == 2
    assert len(committed.committed_paths(spark, scratch)) == 3


def test_long_chain_is_one_component(spark):
    chain = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    other = spark.createDataFrame([(9001, 9000), (9000, 9002), (9500, 9500), (None, 1)], "a long, b long")
    found = connected_components(chain.union(other)).groupBy("component").count().collect()
    assert {(r[0], r[1]) for r in found} == {(0, 3001), (9000, 3), (9500, 1)}


def rows_in(spark, root):
    return sorted(r.id for r in committed.read_all(spark, root, "id long").collect())


def test_compaction_keeps_every_row(spark, scratch):
    days = spark.range(40).withColumn("day", F.col("id") % 7)
    assert committed.append_by(days, scratch, "day") == 7
    before = committed.read_all(spark, scratch, "id long")  # a reader that starts before
    merged, rival = (committed.write_merged(spark, scratch, "id long") for _ in range(2))
    committed.append(spark.range(100, 103), scratch)  # arrives meanwhile
    assert rows_in(spark, scratch) == [*range(40), 100, 101, 102]  # a run that stops here changes nothing
    assert committed.commit_merged(spark, scratch, merged) == 1 and committed.commit_merged(spark, scratch, rival) == 0
    assert rows_in(spark, scratch) == [*range(40), 100, 101, 102] and before.count() == 40
    assert len(committed.committed_paths(spark, scratch)) == 2
    assert committed.compact(spark, scratch, "id long") == 1 and committed.compact(spark, scratch, "id long") == 0
    assert rows_in(spark, scratch) == [*range(40), 100, 101, 102]


def test_a_batch_appended_by_two_runs_counts_once(spark, scratch):
    for _ in range(2):
        committed.append(spark.range(3), scratch, note="monday")
    committed.append(spark.range(3), scratch, note="tuesday")
    assert rows_in(spark, scratch) == [0, 0, 1, 1, 2, 2] and committed.commit_notes(spark, scratch) == {"monday", "tuesday"}
