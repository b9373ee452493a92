-- Zoned rows inside the 81 study weeks from 2023-03-09 (flexible time parse).
SELECT * FROM (
  SELECT *, CAST(floor(datediff('day', DATE '2023-03-09', CAST(incident_time AS DATE)) / 7.0) AS INTEGER) + 1 AS week_index
  FROM (SELECT *, {{flex(acci_time)}} AS incident_time FROM {{zoned_incidents}})
  WHERE incident_time IS NOT NULL
) WHERE week_index BETWEEN 1 AND 81
