SELECT category, count(*) AS incident_count, count(*) / sum(count(*)) OVER () AS share
FROM {{strict_reports}} WHERE h BETWEEN 7 AND 9 GROUP BY category
