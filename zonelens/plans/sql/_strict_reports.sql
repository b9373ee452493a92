SELECT *, CAST(t AS DATE) AS d, hour(t) AS h,
       CASE WHEN dayofweek(t) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type
FROM (SELECT *, {{strict(acci_time)}} AS t FROM incident_reports) WHERE t IS NOT NULL
