-- Zoned rows with a strict-parse time and a zone.
SELECT * FROM (SELECT *, {{strict(acci_time)}} AS t FROM {{zoned_incidents}}) WHERE t IS NOT NULL AND community IS NOT NULL
