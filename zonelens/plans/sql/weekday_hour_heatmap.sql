WITH r AS (SELECT *, CAST(isodow(t) AS INTEGER) AS weekday FROM {{strict_reports}}),
dates AS (SELECT weekday, count(DISTINCT d) AS dates FROM r GROUP BY weekday)
SELECT r.weekday, CAST(r.h AS INTEGER) AS hour, count(*) AS incident_count, dates.dates, count(*) / dates.dates AS avg_incidents
FROM r JOIN dates ON dates.weekday = r.weekday GROUP BY r.weekday, r.h, dates.dates
