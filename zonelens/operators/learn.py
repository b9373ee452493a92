"""Models over incidents: a name-based category classifier, location clusters and a weekly forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelens.functions.text import tokens
from zonelens.functions.timeparts import week_start
from zonelens.session import dealt


def naive_bayes_train(rows: DataFrame, text_col: str = "acci_name", label_col: str = "category") -> dict:
    """Multinomial naive Bayes with add-one smoothing on name tokens.

    Returns the model as two frames: ``classes`` (label, log prior, log of the
    smoothed denominator) and ``tokens`` (token, map of label to count).  Token
    counts are a grouped aggregate; nothing is collected per row.
    """
    train = rows.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
    total = train.count()
    toks = train.select(F.col(label_col).alias("label"), F.explode(tokens(text_col)).alias("token"))
    per = toks.groupBy("token", "label").agg(F.count("*").alias("n"))
    vocab = per.select("token").distinct().count()
    class_rows = train.groupBy(F.col(label_col).alias("label")).agg(F.count("*").alias("rows"))
    class_tokens = per.groupBy("label").agg(F.sum("n").alias("tokens"))
    classes = class_rows.join(class_tokens, "label", "left").select(
        "label", F.log(F.col("rows") / F.lit(float(total))).alias("log_prior"),
        F.log(F.coalesce("tokens", F.lit(0)) + F.lit(vocab)).alias("log_den"),
    )
    token_table = per.groupBy("token").agg(F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("counts"))
    return {"classes": classes, "tokens": token_table, "vocabulary": vocab, "rows": total}


def naive_bayes_predict(rows: DataFrame, model: dict, text_col: str = "acci_name") -> DataFrame:
    """Add ``predicted_category``; ties go to the alphabetically smallest label.

    Scores depend only on the name, so they are computed once per distinct name
    and joined back.  The class list is the model's (a handful of labels).
    """
    classes = model["classes"].orderBy("label").collect()
    labels = [c["label"] for c in classes]
    if not labels:
        return rows.withColumn("predicted_category", F.lit(None).cast("string"))
    names = rows.select(text_col).where(F.col(text_col).isNotNull()).distinct()
    toks = names.select(text_col, F.explode(tokens(text_col)).alias("token"))
    toks = toks.join(model["tokens"], "token", "inner")
    sums = []
    for c in classes:
        term = F.log(F.coalesce(F.try_element_at("counts", F.lit(c["label"])), F.lit(0)) + F.lit(1.0)) - F.lit(c["log_den"])
        sums.append(F.sum(term).alias(f"_s{len(sums)}"))
    scored = toks.groupBy(text_col).agg(*sums)
    scored = names.join(scored, text_col, "left")
    score_structs = [
        F.struct((F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) + F.lit(c["log_prior"])).alias("s"), F.lit(-i).alias("o"),
                 F.lit(c["label"]).alias("label"))
        for i, c in enumerate(classes)
    ]
    best = scored.select(text_col, F.array_max(F.array(*score_structs))["label"].alias("predicted_category"))
    return rows.join(best, text_col, "left")


def kmeans_locations(rows: DataFrame, k: int = 8, seed: int = 7, lon: str = "acci_y", lat: str = "acci_x",
                     max_iter: int = 30) -> DataFrame:
    """Cluster incident locations with k-means (k-means|| start); one row per cluster.

    Columns: cluster_id, center_lon, center_lat, incidents, mean_distance_deg.  The points are kept in memory
    between the steps, in parts whose size does not grow with their number.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    pts = dealt(rows.where(F.col(lon).isNotNull() & F.col(lat).isNotNull()).select(
        F.col(lon).alias("lon"), F.col(lat).alias("lat")
    ))
    vec = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster_id").fit(vec)
    centers = model.clusterCenters()
    assigned = model.transform(vec)
    spark = rows.sparkSession
    ctab = spark.createDataFrame([(i, float(c[0]), float(c[1])) for i, c in enumerate(centers)],
                                 "cluster_id int, center_lon double, center_lat double")
    stats = assigned.join(F.broadcast(ctab), "cluster_id").groupBy("cluster_id", "center_lon", "center_lat").agg(
        F.count("*").alias("incidents"),
        F.avg(F.sqrt((F.col("lon") - F.col("center_lon")) ** 2 + (F.col("lat") - F.col("center_lat")) ** 2)).alias(
            "mean_distance_deg"),
    )
    return stats


def forecast_weekly(panel: DataFrame, horizon: int = 4, zone: str = "community",
                    last_week: int | None = None, study_start=None) -> DataFrame:
    """Forecast each zone's next ``horizon`` weeks from its covered history.

    Weeks in which no zone has any incident are gaps in reporting, not quiet
    weeks, so they are left out of the history.  The point forecast is the
    zone's median weekly count over the covered weeks (the best constant under
    absolute error for counts without trend); ``expected`` is their mean.
    Both are per-zone aggregates over at most the study's weeks.
    Columns: community, week_index, week_start, forecast, expected, weeks_used.
    """
    if last_week is None:
        last_week = panel.agg(F.max("week_index")).first()[0]
    hist = panel.where(F.col("week_index") <= last_week)
    covered = hist.groupBy("week_index").agg(F.sum("accident_count").alias("_t")).where(F.col("_t") > 0).select("week_index")
    used = hist.join(covered, "week_index", "left_semi")
    fit = used.groupBy(zone).agg(
        F.percentile(F.col("accident_count").cast("double"), 0.5).alias("forecast"),
        F.avg("accident_count").alias("expected"), F.count("*").alias("weeks_used"),
    )
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
    week = (F.lit(last_week) + F.col("_h")).cast("int")
    if study_start is not None:
        start = week_start(week, study_start)
    else:
        known = panel.select("week_index", "week_start").distinct()
        first = known.agg(F.min_by("week_start", "week_index"), F.min("week_index")).first()
        start = F.date_add(F.lit(first[0]), ((week - F.lit(first[1])) * 7).cast("int"))
    return steps.select(
        zone, week.alias("week_index"), start.alias("week_start"),
        "forecast", "expected", "weeks_used",
    )
