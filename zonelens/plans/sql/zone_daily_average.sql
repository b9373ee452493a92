SELECT community, count(DISTINCT CAST(t AS DATE)) AS active_days, count(*) AS incident_count,
       count(*) / count(DISTINCT CAST(t AS DATE)) AS avg_per_day
FROM {{strict_zoned}} GROUP BY community
