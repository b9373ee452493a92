SELECT day_type, count(DISTINCT d) AS dates, count(*) AS rows FROM {{strict_reports}} GROUP BY day_type
