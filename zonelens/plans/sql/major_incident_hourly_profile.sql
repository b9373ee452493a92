WITH r AS (SELECT * FROM {{strict_reports}}),
days AS (SELECT day_type, count(DISTINCT d) AS days FROM r GROUP BY day_type)
SELECT r.day_type, CAST(r.h AS INTEGER) AS hour, count(*) AS incident_count, days.days, count(*) / days.days AS avg_incidents
FROM r JOIN days ON days.day_type = r.day_type WHERE r.category = 'Major' GROUP BY r.day_type, r.h, days.days
