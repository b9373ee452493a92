-- Zone points: zones matching exactly one population row, with a density.
SELECT c.community, c.incident_count, p.population_density
FROM (SELECT community, count(*) AS incident_count FROM {{zoned_incidents}} GROUP BY community) c
JOIN (SELECT name, max(population_density) AS population_density, count(*) AS n FROM zone_population
      WHERE name IS NOT NULL GROUP BY name) p ON p.name = c.community
WHERE p.n = 1 AND p.population_density IS NOT NULL
