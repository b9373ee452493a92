SELECT name, population_2023, area, population_density AS given_density,
       CASE WHEN area <> 0 THEN population_2023 / area END AS computed_density,
       CASE WHEN population_density IS NULL OR (CASE WHEN area <> 0 THEN population_2023 / area END) IS NULL THEN 'missing'
            WHEN abs(population_density - population_2023 / area) > 1e-6 * abs(population_2023 / area) THEN 'mismatch'
            ELSE 'ok' END AS status
FROM zone_population
