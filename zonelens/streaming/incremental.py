"""Restartable, incremental zone assignment of delivered report files.

Each run takes the next few source files that are not yet in the ledger, zones
their rows and commits the zoned rows together with the names of the files
they cover.  The ledger is the set of committed runs, so a run stopped before
its commit leaves nothing visible and its files are simply taken again by the
next run: no file is skipped and none is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonelens.operators.spatial import ZoneIndex, assign_zones
from zonelens.session import stored
from zonelens.sources.committed import committed_paths, publish_many
from zonelens.sources.tables import INCIDENT_REPORTS

ZONED = T.StructType(INCIDENT_REPORTS.fields + [T.StructField("community", T.StringType())])
FILES = T.StructType([T.StructField("source_file", T.StringType())])


def done_files(spark: SparkSession, out_root: str) -> DataFrame:
    paths = committed_paths(spark, out_root)
    if not paths:
        return spark.createDataFrame([], FILES)
    return spark.read.schema(FILES).parquet(*[f"{p}/files" for p in paths])


def delivered_files(reports: DataFrame) -> DataFrame:
    """Names of the delivered files, stored so that several runs list them once.  Rows without a file name belong to no file."""
    return stored(reports.select("source_file").where("source_file is not null").distinct(), "delivered-files")


def zone_next_files(reports: DataFrame, features, out_root: str, files_per_run: int, files: DataFrame | None = None) -> int:
    """One run: zone the rows of the next ``files_per_run`` pending files; returns how many were taken.

    ``files`` are the delivered_files, listed here when not given.  Files are taken in the order of their names.  Where the table is written in
    that order, as deliveries are, a run reads only the row groups that its files lie in.
    """
    spark = reports.sparkSession
    index = features if isinstance(features, ZoneIndex) else ZoneIndex.build(features)
    files = delivered_files(reports) if files is None else files
    pending = files.join(done_files(spark, out_root), "source_file", "left_anti")
    batch = stored(pending.orderBy("source_file").limit(files_per_run), "next-files")
    taken, first, last = batch.agg(F.count("*"), F.min("source_file"), F.max("source_file")).first()
    if taken == 0:
        return 0
    rows = reports.where(F.col("source_file").between(first, last)).join(F.broadcast(batch), "source_file", "left_semi")
    publish_many({"rows": assign_zones(rows, index), "files": batch}, out_root)
    return taken


def zone_all_files(reports: DataFrame, features, out_root: str, files_per_run: int, max_runs: int | None = None,
                   files: DataFrame | None = None) -> int:
    """Run until every file is zoned (or ``max_runs`` runs); returns the number of runs made."""
    index = features if isinstance(features, ZoneIndex) else ZoneIndex.build(features)
    files = delivered_files(reports) if files is None else files
    runs = 0
    while max_runs is None or runs < max_runs:
        if zone_next_files(reports, index, out_root, files_per_run, files) == 0:
            break
        runs += 1
    return runs


def zoned_so_far(spark: SparkSession, out_root: str) -> DataFrame:
    paths = committed_paths(spark, out_root)
    if not paths:
        return spark.createDataFrame([], ZONED)
    return spark.read.schema(ZONED).parquet(*[f"{p}/rows" for p in paths])
