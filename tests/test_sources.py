import json
import os

import pytest

from geo import features, points, square
from zonelens.operators import spatial as S
from zonelens.operators import views as V
from zonelens.operators.panel import weekly_panel
from zonelens.sources import read_csv, read_csv_strings, read_features, write_csv


def test_geojson_collection_reads_like_the_feature_table(spark, scratch):
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"CNAME_E": "P", "Area Sq Km": 16},
         "geometry": {"type": "Polygon", "coordinates": [square(0, 0, 4, 4), square(1, 1, 2, 2)]}},
        {"type": "Feature", "properties": {"CNAME_E": "Q"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[square(5, 5, 6, 6)], [square(7, 7, 8, 8)]]}},
        {"type": "Feature", "properties": {"CNAME_E": "none"}, "geometry": None},
    ]}
    path = os.path.join(scratch, "zones.geojson")
    with open(path, "w") as f:
        json.dump(doc, f, indent=2)
    feats = read_features(spark, path)
    rows = feats.orderBy("feature_pos").collect()
    assert [r["feature_pos"] for r in rows] == [0, 1, 2]
    assert rows[0]["properties"]["Area Sq Km"] == "16"
    assert json.loads(rows[1]["geometry"]["coordinates"]) == doc["features"][1]["geometry"]["coordinates"]
    assert rows[2]["geometry"] is None
    pts = points(spark, [(0.5, 0.5), (1.5, 1.5), (7.5, 7.5)])
    got = sorted((r["acci_id"], r["community"]) for r in S.assign_zones(pts, feats).collect())
    assert got == [("0", "P"), ("1", "Unspecified"), ("2", "Q")]


def test_geojson_lines_layout(spark, scratch):
    path = os.path.join(scratch, "zones.jsonl")
    with open(path, "w") as f:
        for name in ("A", "B"):
            f.write(json.dumps({"type": "Feature", "properties": {"CNAME_E": name},
                                "geometry": {"type": "Polygon", "coordinates": [square(0, 0, 1, 1)]}}) + "\n")
    assert sorted(r["properties"]["CNAME_E"] for r in read_features(spark, path, layout="lines").collect()) == ["A", "B"]


def _collection(path, names, crs=None, corner=(0, 0)):
    x, y = corner
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"CNAME_E": n}, "geometry": {"type": "Polygon", "coordinates": [square(x, y, x + 1e6, y + 1e6)]}}
        for n in names]}
    if crs:
        doc["crs"] = {"type": "name", "properties": {"name": crs}}
    with open(path, "w") as f:
        json.dump(doc, f)


@pytest.mark.parametrize("layout", ["collection", "lines"])
def test_positions_count_on_through_all_files(spark, scratch, layout):
    folder = os.path.join(scratch, "zones")
    os.makedirs(folder)
    for name, zones in (("b.json", "CDE"), ("a.json", "AB")):
        path = os.path.join(folder, name)
        _collection(path, zones)
        if layout == "lines":
            with open(path) as f:
                features_of_file = json.load(f)["features"]
            with open(path, "w") as f:
                f.writelines(json.dumps(z) + "\n" for z in features_of_file)
    rows = read_features(spark, folder, layout).orderBy("feature_pos").collect()
    assert [(r["feature_pos"], r["properties"]["CNAME_E"]) for r in rows] == list(enumerate("ABCDE"))


def test_declared_coordinate_system_is_obeyed(spark, scratch):
    path = os.path.join(scratch, "zones.geojson")
    _collection(path, "A", "urn:ogc:def:crs:EPSG::3857")
    ring = json.loads(read_features(spark, path).first()["geometry"]["coordinates"])[0]
    assert ring[2] == pytest.approx([8.983152841195214, 8.946573850543412])  # a million metres east and north
    _collection(path, "A", "urn:ogc:def:crs:OGC:1.3:CRS84")
    assert json.loads(read_features(spark, path).first()["geometry"]["coordinates"])[0][2] == [1e6, 1e6]
    _collection(path, "A", "EPSG:32640")
    with pytest.raises(Exception, match="unsupported coordinate reference system"):
        read_features(spark, path).collect()


def test_csv_round_trip_keeps_spaces_quotes_and_commas(spark, scratch):
    df = spark.createDataFrame([(" padded ", 'says "hi", twice', 1.5), ("x", None, None), ("", "", 2.0)], "a string, b string, c double")
    path = write_csv(df, os.path.join(scratch, "out_csv"))
    back = read_csv(spark, path, schema=df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    strings = read_csv_strings(spark, path)
    assert all(t.simpleString() == "string" for t in [f.dataType for f in strings.schema.fields])
    inferred = read_csv(spark, path)
    assert dict(inferred.dtypes)["c"] == "double"


def test_linked_views_filter_each_other_only(spark):
    import datetime as dt
    panel = spark.createDataFrame(
        [("A", 1, dt.date(2024, 1, 4), 2), ("A", 2, dt.date(2024, 1, 11), 0), ("B", 1, dt.date(2024, 1, 4), 1),
         ("B", 2, dt.date(2024, 1, 11), 3)], "community string, week_index int, week_start date, accident_count bigint")
    feats = features(spark, [("A", "1", "Polygon", [square(0, 0, 1, 1)]), ("B", "1", "Polygon", [square(1, 0, 2, 1)])])
    views = V.space_time_views(panel, feats, zones={"A"}, bounds=(dt.date(2024, 1, 11), dt.date(2024, 1, 11)))
    assert sorted((r.community, r.accident_count, r.geometry_type) for r in views.where("view = 'map' and week_start is null").collect()) == [("A", 0, "Polygon"), ("B", 3, "Polygon")]
    assert [tuple(r) for r in views.where("view = 'trend'").collect()] == [("trend", None, None, dt.date(2024, 1, 4), 2, None, None)]
    assert V.space_time_views(panel, feats).groupBy("view").agg({"accident_count": "sum"}).collect() == [("map", 6), ("trend", 6)]
