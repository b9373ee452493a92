SELECT acci_id, acci_time, {{flex(acci_time)}} AS incident_time, {{form(acci_time)}} AS form FROM incident_reports
