WITH t AS (SELECT community, count(*) AS incident_count FROM {{zoned_incidents}} GROUP BY community),
p AS (SELECT upper({{trimmed(name)}}) AS k, CASE WHEN count(*) = 1 THEN any_value(population_2023) END AS population_2023
      FROM zone_population WHERE name IS NOT NULL GROUP BY k)
SELECT t.community, t.incident_count, p.population_2023,
       CASE WHEN p.population_2023 <> 0 THEN t.incident_count * 1000.0 / p.population_2023 END AS per_thousand
FROM t LEFT JOIN p ON p.k = upper({{trimmed(t.community)}}) WHERE t.community <> 'Unspecified'
