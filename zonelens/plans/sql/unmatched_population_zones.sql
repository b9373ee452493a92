SELECT DISTINCT upper({{trimmed(name)}}) AS name FROM zone_population
WHERE name IS NOT NULL AND upper({{trimmed(name)}}) NOT IN (SELECT name FROM {{area_lookup}})
