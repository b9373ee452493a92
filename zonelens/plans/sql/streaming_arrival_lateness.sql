SELECT date_trunc('hour', received_at) AS window_start, count(*) AS records,
       count(*) FILTER (WHERE t IS NOT NULL AND epoch(received_at) - epoch(t) > 86400) AS late_records,
       count(*) FILTER (WHERE t IS NULL) AS unparsed_records
FROM (SELECT received_at, {{flex(acci_time)}} AS t FROM incident_reports) GROUP BY 1
