import datetime

from pyspark.sql import functions as F

from zonelens.operators import learn, views

ZONED = "acci_id string, acci_time string, category string, community string"


def zoned(spark, rows):
    return spark.createDataFrame(rows, ZONED)


def test_time_of_day_views(spark):
    rows = zoned(spark, [("1", "04/03/2024 8:10", "Minor", "A"), ("2", "05/03/2024 8:50", "Minor", "A"), ("3", "05/03/2024 8:00", "Major", "A"),
                         ("4", "09/03/2024 23:00", "Other", "A"), ("5", "09/03/2024 9:00", None, "A"), ("6", "junk", "Minor", "A")])
    found = {tuple(r) for r in views.time_of_day_views(rows, ["Minor", "Other"], (7, 19)).collect()}
    weekday, weekend = (next(r[1] for r in found if r[2] == hour) for hour in (8, 23))
    assert found == {("hour_profile", weekday, 8, None, 2, 1.0), ("hour_profile", weekend, 23, None, 1, 1.0),
                     ("category_mix", None, None, "Minor", 2, 0.5), ("category_mix", None, None, "Major", 1, 0.25), ("category_mix", None, None, None, 1, 0.25)}
    everything = views.time_of_day_views(rows).where("view = 'category_mix'")
    assert everything.agg(F.sum("incident_count")).first()[0] == 6


def test_density_views(spark):
    rows = zoned(spark, [("1", None, "Major", "A"), ("2", None, "Major", "B"), ("3", None, "Minor", "A"), ("4", None, None, "C"), ("5", None, "Major", "A")])
    population = spark.createDataFrame([("A", 12.5), ("A", 12.5), ("b", 3.0), (None, 1.0)], "name string, population_density double")
    assert {tuple(r) for r in views.density_views(rows, population, ["Major"]).collect()} == {
        ("categories", "Major", None, 3, None), ("categories", "Minor", None, 1, None), ("categories", None, None, 1, None),
        ("zones", None, "A", 2, 12.5), ("zones", None, "B", 1, None)}


def test_classifier_with_a_single_label(spark):
    rows = spark.createDataFrame([("a b", "Minor"), ("a", None)], "acci_name string, category string")
    assert {r.predicted_category for r in learn.naive_bayes_predict(rows, learn.naive_bayes_train(rows)).collect()} == {"Minor"}
