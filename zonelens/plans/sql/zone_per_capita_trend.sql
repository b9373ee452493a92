WITH r AS (
  SELECT community, year(t) AS year, CAST(t AS DATE) AS d FROM (SELECT community, {{flex(acci_time)}} AS t FROM {{zoned_incidents}}) WHERE t IS NOT NULL
), days AS (SELECT year, count(DISTINCT d) AS observed_days FROM r GROUP BY year
), yearly AS (SELECT community, year, count(*) AS incidents FROM r WHERE community <> 'Unspecified' GROUP BY ALL
), residents AS (
  SELECT upper({{trimmed(name)}}) AS k, year, max(population) AS population FROM zone_population_yearly GROUP BY ALL HAVING count(*) = 1
), rates AS (
  SELECT community, y.year, incidents, observed_days, population, incidents * 1000 / nullif(population, 0) * 365 / observed_days AS per_thousand
  FROM yearly y JOIN days USING (year) LEFT JOIN residents p ON p.k = upper({{trimmed(community)}}) AND p.year = y.year
)
SELECT a.community, CAST(a.year AS INTEGER) AS year, a.incidents, a.observed_days, a.population, a.per_thousand, a.per_thousand / b.per_thousand - 1 AS change
FROM rates a LEFT JOIN rates b ON b.community = a.community AND b.year = a.year - 1
