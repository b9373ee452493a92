import math
from collections import Counter, deque

import pytest
from pyspark.sql import functions as F

from zonelens.operators import clusters as C
from zonelens.operators import learn as L
from zonelens.operators import panel as P
from zonelens.operators import quality as Q
from zonelens.operators import sketches as K
from zonelens.operators import spatial as S
from zonelens.sources import read_table


def test_distinct_id_estimates_within_five_percent(spark, medium):
    zoned = S.assign_zones(read_table(spark, medium, "incident_reports"), read_table(spark, medium, "zone_features"))
    rows = P.with_week(zoned).where(P.in_study())
    est = {(r[0], r[1]): r[2] for r in K.approx_distinct_ids(rows).collect()}
    exact = {(r[0], r[1]): r[2] for r in rows.where("acci_id IS NOT NULL").groupBy("community", "week_index")
             .agg(F.count_distinct("acci_id")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(1, round(0.05 * n))


def test_delay_quantiles_within_rank_bounds(spark, small):
    rows = Q.delay_rows(read_table(spark, small, "incident_reports"))
    by_month = {}
    for r in rows.collect():
        by_month.setdefault(r["month"], []).append(r["delay"])
    for r in K.approx_quantiles(rows, "delay", "month").collect():
        values = sorted(by_month[r["month"]])
        n = len(values)
        assert r["rows"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= got <= values[hi - 1]


def test_frequent_names_match_exact_counts(spark, medium):
    reports = read_table(spark, medium, "incident_reports")
    names = [r[0] for r in reports.select("acci_name").collect()]
    n = len(names)
    exact = {k: v for k, v in Counter(x for x in names if x is not None).items() if v >= 0.01 * n}
    got = {r[0]: r[1] for r in K.frequent_values(reports, "acci_name", 0.01).collect()}
    assert got == exact


def _naive_bayes(train, todo):
    import re
    tok = lambda s: [t for t in re.split(r"[^\w]|_", s.lower()) if t]
    labels = sorted({c for _, c in train})
    prior = Counter(c for _, c in train)
    counts = {c: Counter() for c in labels}
    for name, c in train:
        counts[c].update(tok(name))
    vocab = set().union(*counts.values())
    totals = {c: sum(counts[c].values()) for c in labels}
    out = []
    for name in todo:
        best = None
        for c in labels:
            s = math.log(prior[c] / len(train)) + sum(
                math.log((counts[c][t] + 1) / (totals[c] + len(vocab))) for t in tok(name) if t in vocab)
            if best is None or s > best[0] + 1e-9:
                best = (s, c)
        out.append(best[1])
    return out


def test_classifier_matches_a_direct_computation(spark, small):
    reports = read_table(spark, small, "incident_reports")
    model = L.naive_bayes_train(reports)
    todo = reports.where(F.col("category").isNull() & F.col("acci_name").isNotNull()).select("acci_id", "acci_name")
    got = Counter((r["acci_name"], r["predicted_category"]) for r in L.naive_bayes_predict(todo, model).collect())
    train = [(r[0], r[1]) for r in reports.where("category IS NOT NULL AND acci_name IS NOT NULL")
             .select("acci_name", "category").collect()]
    names = [r[0] for r in todo.select("acci_name").collect()]
    assert got == Counter(zip(names, _naive_bayes(train, names)))


def test_kmeans_covers_every_located_incident(spark, small):
    reports = read_table(spark, small, "incident_reports")
    out = L.kmeans_locations(reports, k=5).collect()
    assert len(out) == 5
    assert sum(r["incidents"] for r in out) == reports.where("acci_x IS NOT NULL AND acci_y IS NOT NULL").count()


def test_forecast_beats_the_long_run_mean_on_held_out_weeks(spark, medium):
    zoned = S.assign_zones(read_table(spark, medium, "incident_reports"), read_table(spark, medium, "zone_features"))
    panel = P.weekly_panel(zoned).cache()
    ours, baseline = [], []
    for last in (69, 73, 77):
        fc = L.forecast_weekly(panel, horizon=4, last_week=last)
        actual = panel.where(f"week_index > {last} AND week_index <= {last + 4}").select("community", "week_index", "accident_count")
        mean = panel.where(f"week_index <= {last}").groupBy("community").agg(F.avg("accident_count").alias("m"))
        j = fc.join(actual, ["community", "week_index"]).join(mean, "community")
        assert j.count() == panel.select("community").distinct().count() * 4
        err = j.agg(F.avg(F.abs(F.col("forecast") - F.col("accident_count"))),
                    F.avg(F.abs(F.col("m") - F.col("accident_count")))).first()
        ours.append(err[0])
        baseline.append(err[1])
    assert sum(ours) < sum(baseline)


def _components(cells):
    left, label = set(cells), {}
    for c in sorted(cells):
        if c not in left:
            continue
        todo, comp = deque([c]), []
        left.discard(c)
        while todo:
            x, y = todo.popleft()
            comp.append((x, y))
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    n = (x + dx, y + dy)
                    if n in left:
                        left.discard(n)
                        todo.append(n)
        for m in comp:
            label[m] = min(comp)
    return label


def test_hot_cell_clusters_match_breadth_first_search(spark, medium):
    reports = read_table(spark, medium, "incident_reports")
    got = {(r["cell_x"], r["cell_y"]): (r["cluster_x"], r["cluster_y"]) for r in C.hot_cell_clusters(reports).collect()}
    cells = S.grid_counts(reports)
    hot = [(r[0], r[1]) for r in C.hot_cells(cells).select("cell_x", "cell_y").collect()]
    assert got == _components(hot)
    assert len(set(got.values())) >= 1
