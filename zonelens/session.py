"""Session helpers: a local session for tests and the shared work folder for written tables."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "zonelens") -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set and Spark runs in this one process, a fresh folder is
    made and registered as the checkpoint folder; a cluster has to name its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="zonelens-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps read the files instead of computing ``df`` again, also after executors are lost.
    Each call writes a folder of its own, which may go once the results are written.
    """
    path = f"{shared_folder(df.sparkSession)}/zonelens/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def input_version(spark: SparkSession, source: str) -> str:
    """A key of the files below ``source``: it changes when a file is added, removed or written again."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    seen = []
    while files.hasNext():
        f = files.next()
        seen.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join([source, *sorted(seen)]).encode()).hexdigest()[:16]


def output_folder(spark: SparkSession, source: str, *parts: str) -> str:
    """A folder for the tables written from the input folder ``source`` as its files are now.

    Re-running with the same files continues in the same folder; changed files get a new one.
    """
    key = input_version(spark, source)
    return "/".join([shared_folder(spark), "zonelens", key, *parts])


ROWS_PER_TASK = 500_000


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` in parts of about ``ROWS_PER_TASK`` rows, with the rows of a key together if keys are given.

    What a task sorts or keeps in memory then stays the same however long the table is.  Rows that fit one part for each core are
    returned as they are.  The rows are counted first, so ``df`` should be cheap to read.
    """
    parts = df.count() // ROWS_PER_TASK + 1
    return df.repartition(parts, *keys) if parts > df.sparkSession.sparkContext.defaultParallelism else df


def balanced(df):
    """Spread a frame over at least as many partitions as the cluster has cores.

    A large table arrives in many more partitions than cores and is returned
    as it is; a small file read as a few splits is spread evenly first, so the
    per-row work that follows uses every core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
