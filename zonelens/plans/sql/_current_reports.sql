SELECT acci_id, acci_time, acci_name, acci_x, acci_y, category, received_at, source_file, versions FROM (
  SELECT *, count(*) OVER (PARTITION BY acci_id) AS versions,
         row_number() OVER (PARTITION BY acci_id ORDER BY received_at DESC NULLS LAST, source_file DESC NULLS LAST,
                            acci_time DESC NULLS LAST, acci_name DESC NULLS LAST, category DESC NULLS LAST,
                            acci_x DESC NULLS LAST, acci_y DESC NULLS LAST) AS k
  FROM incident_reports WHERE acci_id IS NOT NULL) WHERE k = 1
