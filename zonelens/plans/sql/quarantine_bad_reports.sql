SELECT * FROM (
  SELECT *, CASE WHEN acci_id IS NULL THEN 'missing_id' WHEN {{flex(acci_time)}} IS NULL THEN 'bad_time'
                 WHEN acci_x IS NULL OR acci_y IS NULL THEN 'missing_point' END AS reason
  FROM incident_reports) WHERE reason IS NOT NULL
