WITH l AS (SELECT *, sign(population_density) * ln(1 + abs(population_density)) AS u, log10(incident_count) AS v FROM {{density_points}}),
f AS (SELECT count(*) AS n, regr_slope(v, u) AS b, regr_intercept(v, u) AS a, var_samp(u) AS vu FROM l),
r AS (SELECT l.*, l.v - (f.a + f.b * l.u) AS residual FROM l, f WHERE f.n >= 3 AND f.vu > 0),
s AS (SELECT stddev_samp(residual) AS s FROM r)
SELECT community, incident_count, population_density, residual, CASE WHEN residual > 0 THEN 'above' ELSE 'below' END AS direction
FROM r, s WHERE abs(residual) > 2 * s.s
