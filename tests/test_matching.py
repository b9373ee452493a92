import datetime as dt
import random

from geo import features, square
from zonelens import session
from zonelens.operators import matching, nearby
from zonelens.sources.tables import INCIDENT_REPORTS


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_texts_match_brute_force(spark):
    rng = random.Random(6)
    a, b = ({"".join(rng.choices("abé ", k=rng.randrange(0, 8))) for _ in range(250)} for _ in range(2))
    found = matching.similar_texts(*(spark.createDataFrame([(t,) for t in [*side, None]], "t string") for side in (a, b)))
    assert {tuple(r) for r in found.collect()} == {(x, y, edits(x, y)) for x in a for y in b if edits(x, y) <= 2}


def test_one_to_one_follows_the_order(spark):
    rng = random.Random(7)
    pairs = sorted({(rng.randrange(40), rng.randrange(50), rng.randrange(60)) for _ in range(500)})
    found = matching.one_to_one(spark.createDataFrame(pairs, "d int, l int, r int"), "l", "r", "d", "l", "r")
    left, right, want = set(), set(), []
    for d, l, r in pairs:
        if l not in left and r not in right:
            left.add(l), right.add(r), want.append((d, l, r))
    assert sorted(map(tuple, found.collect())) == want


def test_pairs_are_written_once_a_round(spark, monkeypatch):
    written = []
    monkeypatch.setattr(matching, "stored", lambda df, name: written.append(df.count()) or session.stored(df, name))
    pairs = spark.createDataFrame([(1, "a", "x"), (2, "a", "y"), (3, "b", "y")], "d int, l string, r string")
    assert sorted(r.d for r in matching.one_to_one(pairs, "l", "r", "d").collect()) == [1, 3]
    assert written == [3, 1]  # the last pair is looked at again, after the second has gone


def test_close_pairs_match_brute_force(spark):
    rng = random.Random(9)
    asked, given = ([(i, rng.randrange(-40, 40) / 64, rng.randrange(-40, 40) / 64, rng.randrange(-50, 50)) for i in range(n)] for n in (150, 400))
    frames = [spark.createDataFrame(rows, "id int, lon double, lat double, at long") for rows in (asked, given)]
    found = nearby.close_pairs(*frames, 1 / 8, 5, 12)
    assert sorted((r.id, r.other_id) for r in found.collect()) == [
        (i, j) for i, x, y, t in asked for j, u, v, w in given if (x - u) ** 2 + (y - v) ** 2 <= 1 / 64 and -5 <= w - t <= 12]


def test_name_suggestions(spark):
    zones = features(spark, [(n, None, "Polygon", [square(0, 0, 1, 1)]) for n in ("DUNE ONE", "Dune Two", " palm ", "PALMS", "HARBOUR", "", None)])
    names = spark.createDataFrame([("DUNE OEN",), ("dune tw",), ("Palm",), ("PALME",), ("PALMX",), ("FAR AWAY",), (None,), ("palme",)], "name string")
    assert {tuple(r) for r in matching.name_suggestions(names, zones).collect()} == {
        ("DUNE OEN", "DUNE ONE", 2), ("DUNE TW", "DUNE TWO", 1), ("PALME", "PALMS", 1), ("PALMX", None, None), ("FAR AWAY", None, None)}


def test_reports_of_two_agencies(spark):
    # made-up incidents; the second agency writes some of them down a little later and beside the spot
    rng, start = random.Random(3), dt.datetime(2024, 1, 1)
    names, first, second = [f"kind {i}" for i in range(12)], [], []
    for i in range(1500):
        at, x, y = start + dt.timedelta(minutes=rng.randrange(40_000)), rng.randrange(2000) / 16384, rng.randrange(2000) / 16384
        name, category = rng.choice(names), rng.choice(["Minor", "Major"])
        first.append((f"{i}", at.strftime("%d/%m/%Y %H:%M"), name, x, y, category, start, "a"))
        if i % 5 == 0:
            later = at + dt.timedelta(minutes=rng.randrange(8))
            second.append((f"B{i}", later.strftime("%d/%m/%Y %H:%M"), None if i % 3 else name.upper(), x + rng.randrange(-4, 5) / 16384, y, category, start, "b"))
    second += [("Bx", "junk", None, 0.0, 0.0, None, start, "b"), ("By", "01/01/2024 10:00", None, None, 0.0, None, start, "b")]
    found = matching.linked_reports(*(spark.createDataFrame(rows, INCIDENT_REPORTS) for rows in (first, second))).collect()
    right = sum(r.other_id == f"B{r.acci_id}" for r in found)
    assert right >= 0.97 * len(found) and right >= 0.97 * 300
    assert len({r.acci_id for r in found}) == len({r.other_id for r in found}) == len(found) and all(0.5 <= r.match_probability <= 1 for r in found)
    none = spark.createDataFrame([], INCIDENT_REPORTS)
    assert matching.linked_reports(none, none).count() == 0
