SELECT community, incident_count, population_density,
       CASE WHEN population_density <> 0 THEN incident_count / population_density END AS ratio,
       CASE WHEN population_density > 0 THEN CAST(floor(log10(incident_count / population_density) / 0.5) AS INTEGER) END AS band
FROM {{density_points}}
