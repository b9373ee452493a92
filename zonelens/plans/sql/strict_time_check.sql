SELECT acci_time, count(*) AS rows FROM incident_reports WHERE {{strict(acci_time)}} IS NULL GROUP BY acci_time
