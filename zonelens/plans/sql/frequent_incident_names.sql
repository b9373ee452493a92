SELECT acci_name, count(*) AS estimated_count FROM incident_reports WHERE acci_name IS NOT NULL GROUP BY acci_name
HAVING count(*) >= 0.01 * (SELECT count(*) FROM incident_reports)
