import pytest

from geo import features, square
from zonelens.operators import enrich as E


@pytest.fixture()
def lookup_zones(spark):
    names = [(" north ", "1"), ("NORTH", "2"), ("NORTH", None), ("", "5"), ("FLAT", "0"), ("OLD  TOWN", "3")]
    return features(spark, [(n, a, "Polygon", [square(i, 0, i + 1, 1)]) for i, (n, a) in enumerate(names)])


@pytest.fixture()
def population(spark):
    return spark.createDataFrame([("North", 100, 9.0, 1.0), ("Flat", 10, None, None), ("Old Town", 30, 1.0, 30.0)],
                                 "name string, population_2023 bigint, area double, population_density double")


def test_area_lookup_takes_the_last_valid_duplicate(lookup_zones):
    got = {r["name"]: (r["area"], r["feature_pos"], r["features"]) for r in E.area_lookup(lookup_zones).collect()}
    assert got == {"NORTH": (2.0, 1, 2), "FLAT": (0.0, 4, 1), "OLD  TOWN": (3.0, 5, 1)}


def test_zone_profile_and_unmatched(lookup_zones, population):
    got = {r["name"]: (r["area"], r["population_density"]) for r in E.zone_profile(population, lookup_zones).collect()}
    assert got == {"NORTH": (2.0, 50.0), "FLAT": (0.0, None), "OLD TOWN": (None, None)}
    assert [r["name"] for r in E.unmatched_zones(population, lookup_zones).collect()] == ["OLD TOWN"]


def test_collapsed_matches_imply_plain_ones(lookup_zones, population):
    got = {r["name"]: (r["plain_match"], r["collapsed_match"]) for r in E.collapsed_name_matches(population, lookup_zones).collect()}
    assert got == {"North": (True, True), "Flat": (True, True), "Old Town": (False, True)}


def test_name_conflicts(lookup_zones):
    rows = E.name_conflicts(lookup_zones).collect()
    assert [(r["name"], r["features"], list(r["feature_positions"]), r["distinct_areas"]) for r in rows] == [
        ("NORTH", 3, [0, 1, 2], 2)]


def test_density_check_statuses(spark):
    pop = spark.createDataFrame([("a", 100, 2.0, 50.0), ("b", 100, 2.0, 51.0), ("c", 100, 0.0, 5.0), ("d", 1, None, 1.0)],
                                "name string, population_2023 bigint, area double, population_density double")
    assert [r["status"] for r in E.density_check(pop).orderBy("name").collect()] == ["ok", "mismatch", "missing", "missing"]


def test_feature_table_shapes(spark):
    feats = features(spark, [("P", " 16 ", "Polygon", [square(0, 0, 4, 4), square(1, 1, 2, 2)]),
                             ("  ", "x", "MultiPolygon", [[square(0, 0, 1, 1)], [square(5, 5, 6, 7)]]),
                             ("G", "1", None, None)])
    rows = {r["feature_pos"]: r.asDict() for r in E.feature_table(feats).collect()}
    assert (rows[0]["area"], rows[0]["parts"], rows[0]["rings"], rows[0]["vertices"], rows[0]["valid"]) == (16.0, 1, 2, 10, True)
    assert (rows[1]["area"], rows[1]["parts"], rows[1]["max_lat"], rows[1]["valid"]) == (None, 2, 7.0, False)
    assert (rows[2]["parts"], rows[2]["min_lon"], rows[2]["valid"]) == (None, None, False)


def test_mercator_bounds_round_trip(spark, small):
    import math
    from zonelens.sources import read_table
    feats = read_table(spark, small, "zone_features")
    merc = {r["feature_pos"]: r for r in E.mercator_bounds(feats).collect()}
    table = {r["feature_pos"]: r for r in E.feature_table(feats).collect()}
    R = 6378137.0
    for pos, m in merc.items():
        assert math.degrees(m["min_x"] / R) == pytest.approx(table[pos]["min_lon"], abs=1e-9)
        assert math.degrees(math.atan(math.sinh(m["max_y"] / R))) == pytest.approx(table[pos]["max_lat"], abs=1e-9)
