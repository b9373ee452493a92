SELECT category, count(*) AS incident_count FROM {{strict_reports}} WHERE h BETWEEN 7 AND 9 GROUP BY category
