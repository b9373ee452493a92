SELECT upper({{trimmed(p.name)}}) AS name, p.population_2023, a.area,
       CASE WHEN a.area <> 0 THEN p.population_2023 / a.area END AS population_density
FROM zone_population p LEFT JOIN {{area_lookup}} a ON a.name = upper({{trimmed(p.name)}})
WHERE p.name IS NOT NULL
