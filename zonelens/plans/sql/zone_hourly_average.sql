WITH z AS (SELECT * FROM {{strict_zoned}}),
d AS (SELECT community, count(DISTINCT CAST(t AS DATE)) AS active_days FROM z GROUP BY community)
SELECT z.community, CAST(hour(z.t) AS INTEGER) AS hour, count(*) AS incident_count, d.active_days,
       count(*) / d.active_days AS avg_per_hour
FROM z JOIN d ON d.community = z.community GROUP BY z.community, hour(z.t), d.active_days
