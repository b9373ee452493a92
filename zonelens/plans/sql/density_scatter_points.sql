SELECT community, incident_count, population_density,
       sign(population_density) * ln(1 + abs(population_density)) AS symlog_density, log10(incident_count) AS log_count
FROM {{density_points}}
