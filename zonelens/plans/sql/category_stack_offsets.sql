WITH c AS (SELECT category, count(*) AS incident_count FROM incident_reports GROUP BY category)
SELECT category, incident_count,
       CAST(coalesce(sum(incident_count) OVER (ORDER BY category ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS stack_start,
       CAST(sum(incident_count) OVER (ORDER BY category ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS stack_end
FROM c
