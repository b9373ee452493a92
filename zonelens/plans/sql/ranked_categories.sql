WITH c AS (SELECT category, count(*) AS incident_count FROM incident_reports GROUP BY category)
SELECT category, incident_count, CAST(row_number() OVER (ORDER BY incident_count DESC, category ASC NULLS LAST) AS INTEGER) AS rank FROM c
