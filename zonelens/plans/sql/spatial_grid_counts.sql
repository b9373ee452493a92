SELECT CAST(floor(acci_y * 64) AS BIGINT) AS cell_x, CAST(floor(acci_x * 64) AS BIGINT) AS cell_y, count(*) AS incident_count,
       CAST(floor(acci_y * 64) AS BIGINT) / 64.0 AS min_lon, CAST(floor(acci_x * 64) AS BIGINT) / 64.0 AS min_lat
FROM incident_reports WHERE acci_x IS NOT NULL AND acci_y IS NOT NULL GROUP BY ALL
