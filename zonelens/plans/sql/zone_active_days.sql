SELECT community, count(DISTINCT CAST(t AS DATE)) AS active_days, min(CAST(t AS DATE)) AS first_date, max(CAST(t AS DATE)) AS last_date
FROM {{strict_zoned}} GROUP BY community
