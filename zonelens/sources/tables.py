"""Table readers and writers.

Every table is read with an explicit schema, so a delivered file with a changed
layout fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonelens.functions.geometry import in_degrees

INCIDENT_REPORTS = T.StructType([
    T.StructField("acci_id", T.StringType()),
    T.StructField("acci_time", T.StringType()),
    T.StructField("acci_name", T.StringType()),
    T.StructField("acci_x", T.DoubleType()),
    T.StructField("acci_y", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
])

GEOMETRY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.StringType()),
])

ZONE_FEATURES = T.StructType([
    T.StructField("feature_pos", T.LongType()),
    T.StructField("feature_type", T.StringType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", GEOMETRY),
])

ZONE_POPULATION = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("population_2023", T.LongType()),
    T.StructField("area", T.DoubleType()),
    T.StructField("population_density", T.DoubleType()),
])

ZONE_LIST = T.StructType([T.StructField("community", T.StringType())])

TRAFFIC_CALENDAR = T.StructType([
    T.StructField("start_text", T.StringType()),
    T.StructField("end_text", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("traffic_impact", T.StringType()),
])

CATEGORY_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("label", T.StringType()),
])

POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])

ROAD_SEGMENTS = T.StructType([
    T.StructField("segment_id", T.LongType()),
    T.StructField("road_name", T.StringType()),
    T.StructField("road_class", T.StringType()),
    T.StructField("length_m", T.LongType()),
    T.StructField("path", T.ArrayType(POINT)),
])

ZONE_POPULATION_YEARLY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("population", T.LongType()),
])

SCHEMAS = {
    "incident_reports": INCIDENT_REPORTS,
    "zone_features": ZONE_FEATURES,
    "zone_population": ZONE_POPULATION,
    "zone_list": ZONE_LIST,
    "traffic_calendar": TRAFFIC_CALENDAR,
    "category_rules": CATEGORY_RULES,
    "road_segments": ROAD_SEGMENTS,
    "zone_population_yearly": ZONE_POPULATION_YEARLY,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_report_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Incident reports as a stream of the Parquet files in ``folder``, which may also be a single file."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isFile():
        folder, pattern = path.getParent().toString(), path.getName()  # a stream reads folders only
    reader = spark.readStream.schema(INCIDENT_REPORTS).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


NO_VALUE = "\u0001"  # stands for an unquoted empty field while reading, so that quoted empty text stays text


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = False) -> DataFrame:
    """CSV with a header; types from ``schema`` when given, otherwise inferred.

    ``multi_line`` allows line breaks inside quotes, but then each file is read by one task.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("nullValue", NO_VALUE).option("multiLine", multi_line)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_csv_strings(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """CSV with a header, every column read as text."""
    reader = spark.read.option("header", True).option("escape", '"').option("nullValue", NO_VALUE)
    return reader.option("multiLine", multi_line).csv(path)


_FEATURE_JSON = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", GEOMETRY),
])


def read_features(spark: SparkSession, path: str, layout: str = "collection") -> DataFrame:
    """GeoJSON zones to one row per feature, in the zone_features layout.

    ``layout="collection"`` reads FeatureCollection documents (one per file);
    ``layout="lines"`` reads one feature per line, which splits across tasks.
    Positions count on through all files, in the order of their paths.  Coordinates stay as JSON text, because
    Polygon and MultiPolygon nest to different depths.  A collection that declares web-mercator metres
    is brought to degrees; any other system than degrees is an error.
    """
    if layout == "collection":
        doc = T.StructType([T.StructField("crs", T.StringType()), T.StructField("features", T.ArrayType(_FEATURE_JSON))])
        raw = spark.read.schema(doc).option("multiLine", True).json(path)
        rows = raw.select(F.col("_metadata.file_path").alias("file"), F.lit(0).alias("block"), "crs",
                          F.posexplode("features").alias("seq", "f"))
    elif layout == "lines":
        raw = spark.read.schema(_FEATURE_JSON).json(path)
        rows = raw.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                          F.lit(None).cast("string").alias("crs"), F.monotonically_increasing_id().alias("seq"),
                          F.struct(*raw.columns).alias("f"))
    else:
        raise ValueError(f"unknown layout {layout!r}")
    earlier = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)  # one row for each split of a file
    starts = rows.groupBy("file", "block").count().select("file", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("file", "block").orderBy("seq")) - 1
    return rows.withColumn("place", place).join(starts, ["file", "block"]).select(
        (F.col("start") + F.col("place")).cast("long").alias("feature_pos"),
        F.col("f.type").alias("feature_type"),
        F.coalesce(F.col("f.properties"), F.create_map().cast("map<string,string>")).alias("properties"),
        in_degrees(F.col("f.geometry"), F.col("crs")).alias("geometry"),
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Overwrite a Parquet table; returns its path."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Overwrite a CSV folder with a header; values are written as they are, untrimmed."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path
