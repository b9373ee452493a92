"""Tables that are replaced or extended by commits, never by deleting files.

A write goes to a fresh folder under the table root; only after it has finished
is a numbered marker file created in ``_commits``.  Readers see committed folders only,
so a job stopped half-way (or an executor lost mid-write) leaves the previous
contents readable and leaves no partial rows behind.  ``publish`` replaces the
table's contents (the latest commit wins); ``append`` adds to them (all commits
are read).

A commit may also replace named parts of an appended table.  All readers apply the markers in the order of their numbers: a
replacement counts only if every part it names is still there, and of commits with one note only the first counts.  So
two writers that do the same work at once can both finish, but the table takes it once.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


SMALL_PART = 64 << 20  # bytes; smaller parts are merged
WHOLE_PART = 512 << 20  # bytes that a merged part holds at most, unless a single part is larger
FILE = 128 << 20
CSV_ROWS = 250_000  # rows of a CSV file: one with line breaks in quotes can't be split, so a task reads all of it


@dataclass
class Commit:
    folder: str
    note: str = ""
    replaces: list[str] = field(default_factory=list)


class _Hadoop:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.jvm = spark.sparkContext._jvm
        self.Path = self.jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self.Path(self.root).getFileSystem(conf)

    def markers(self) -> list[str]:
        d = self.Path(f"{self.root}/_commits")
        if not self.fs.exists(d):
            return []
        return sorted(s.getPath().getName() for s in self.fs.listStatus(d) if s.getPath().getName().isdigit())

    def read(self, marker: str) -> Commit | None:
        """The commit that a marker names; None while its writer is at it."""
        stream = self.fs.open(self.Path(f"{self.root}/_commits/{marker}"))
        try:
            text = bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
        try:
            return Commit(**json.loads(text))
        except json.JSONDecodeError:
            return None

    def parts(self) -> tuple[list[str], set[str]]:
        """The data folders that make up an appended table, and the notes of all its commits."""
        folders: dict[str, None] = {}
        notes: set[str] = set()
        for commit in filter(None, map(self.read, self.markers())):
            if commit.note in notes or not folders.keys() >= set(commit.replaces):
                continue
            for old in commit.replaces:
                del folders[old]
            folders[commit.folder] = None
            if commit.note:
                notes.add(commit.note)
        return list(folders), notes

    def size(self, folder: str) -> int:
        return self.fs.getContentSummary(self.Path(f"{self.root}/{folder}")).getLength()

    def mark(self, *commits: Commit) -> None:
        """Name each commit in the next free marker; of two writers, one takes the number after."""
        number = int((self.markers() or ["0"])[-1])
        for commit in commits:
            while True:
                number += 1
                path = self.Path(f"{self.root}/_commits/{number:012d}")
                try:
                    out = self.fs.create(path, False)
                    break
                except Py4JJavaError:
                    if not self.fs.exists(path):
                        raise
            try:
                out.write(bytearray(json.dumps(asdict(commit)).encode()))
            finally:
                out.close()


def new_folder_name() -> str:
    return uuid.uuid4().hex


def _write(df: DataFrame, path: str, partition_by=None, fmt: str = "parquet") -> None:
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        (w.option("header", True).option("maxRecordsPerFile", CSV_ROWS).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(path))
    else:
        w.parquet(path)


def publish(df: DataFrame, root: str, partition_by=None, fmt: str = "parquet", note: str = "") -> str:
    """Write ``df`` as the new contents of the table at ``root``; returns the data folder."""
    name = new_folder_name()
    path = f"{root.rstrip('/')}/{name}"
    _write(df, path, partition_by, fmt)
    _Hadoop(df.sparkSession, root).mark(Commit(name, note))
    return path


def publish_many(frames: dict[str, DataFrame], root: str) -> str:
    """Write several frames (sub-folders by name) as one commit of the table at ``root``."""
    name = new_folder_name()
    path = f"{root.rstrip('/')}/{name}"
    spark = None
    for sub, df in frames.items():
        _write(df, f"{path}/{sub}")
        spark = df.sparkSession
    _Hadoop(spark, root).mark(Commit(name))
    return path


def append(df: DataFrame, root: str, note: str = "") -> str:
    """Add ``df`` to the table at ``root`` as one more committed part; a second part with the same note has no effect."""
    return publish(df, root, note=note)


def append_by(df: DataFrame, root: str, column: str) -> int:
    """Add one committed part for each value of ``column``, in order, from a single write; returns their number.

    The column itself is not stored.  For a backlog of deliveries that would each have been a part.
    """
    table, name = _Hadoop(df.sparkSession, root), new_folder_name()
    _write(df.repartition(column), f"{root.rstrip('/')}/{name}", [column])
    folders = sorted(s.getPath().getName() for s in table.fs.listStatus(table.Path(f"{root.rstrip('/')}/{name}")) if s.isDirectory())
    table.mark(*(Commit(f"{name}/{folder}") for folder in folders))
    return len(folders)


def write_merged(spark: SparkSession, root: str, schema) -> list[Commit]:
    """Write a larger part for each group of small neighbouring parts, without committing it yet."""
    table, groups, filled = _Hadoop(spark, root), [[]], 0
    for folder in table.parts()[0]:
        size = table.size(folder)
        if size >= SMALL_PART or filled + size > WHOLE_PART:
            groups.append([])
            filled = 0
        if size < SMALL_PART:
            groups[-1].append((folder, size))
            filled += size
    merged = []
    for group in (g for g in groups if len(g) > 1):
        folders, name = [folder for folder, _ in group], new_folder_name()
        rows = spark.read.schema(schema).parquet(*(f"{table.root}/{f}" for f in folders))
        _write(rows.coalesce(-(-sum(size for _, size in group) // FILE) or 1), f"{table.root}/{name}")
        merged.append(Commit(name, replaces=folders))
    return merged


def commit_merged(spark: SparkSession, root: str, merged: list[Commit]) -> int:
    """Put merged parts in the place of those they were made from; returns how many took effect.

    One whose parts have been replaced meanwhile has no effect.  Readers see the same rows before, between and after.
    """
    table = _Hadoop(spark, root)
    table.mark(*merged)
    live = set(table.parts()[0])
    return sum(commit.folder in live for commit in merged)


def compact(spark: SparkSession, root: str, schema) -> int:
    """Merge the small parts of an appended table into fewer, larger ones; returns the number of new parts.

    Files of replaced parts stay for readers that have started already.
    """
    return commit_merged(spark, root, write_merged(spark, root, schema))


def latest_commit(spark: SparkSession, root: str) -> Commit | None:
    """The last finished commit of a published table, with its folder as a path."""
    table = _Hadoop(spark, root)
    for marker in reversed(table.markers()):
        if commit := table.read(marker):
            return Commit(f"{table.root}/{commit.folder}", commit.note, commit.replaces)
    return None


def latest_path(spark: SparkSession, root: str) -> str | None:
    commit = latest_commit(spark, root)
    return commit and commit.folder


def committed_paths(spark: SparkSession, root: str) -> list[str]:
    return [f"{root.rstrip('/')}/{folder}" for folder in _Hadoop(spark, root).parts()[0]]


def compacted_paths(spark: SparkSession, root: str) -> set[str]:
    """The parts that were merged from others, so their rows come from several writes."""
    table = _Hadoop(spark, root)
    return {f"{table.root}/{commit.folder}" for commit in filter(None, map(table.read, table.markers())) if commit.replaces}


def commit_notes(spark: SparkSession, root: str) -> set[str]:
    """Notes of all commits, such as the batches merged so far."""
    return _Hadoop(spark, root).parts()[1]


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The table's current contents (its latest commit)."""
    path = latest_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed contents under {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_all(spark: SparkSession, root: str, schema) -> DataFrame:
    """Every committed part of an appended table (empty with ``schema`` when none)."""
    paths = committed_paths(spark, root)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
