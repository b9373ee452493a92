SELECT acci_id, {{flex(acci_time)}} AS incident_time, acci_name, category, acci_x AS lat, acci_y AS lon, received_at, source_file
FROM incident_reports WHERE acci_id IS NOT NULL AND {{flex(acci_time)}} IS NOT NULL AND acci_x IS NOT NULL AND acci_y IS NOT NULL
