WITH c AS (SELECT community, count(*) AS incident_count FROM {{zoned_incidents}} GROUP BY community),
p AS (SELECT name, max(population_density) AS population_density FROM zone_population WHERE name IS NOT NULL GROUP BY name)
SELECT c.community, c.incident_count, p.population_density FROM c LEFT JOIN p ON p.name = c.community
