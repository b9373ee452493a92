WITH r AS (SELECT CAST(date_trunc('month', t) AS DATE) AS month, epoch(received_at) - epoch(t) AS delay
           FROM (SELECT {{flex(acci_time)}} AS t, received_at FROM incident_reports) WHERE t IS NOT NULL)
SELECT month, count(*) AS rows, count(*) FILTER (WHERE delay > 86400) AS late_rows, avg(delay) AS mean_delay_seconds,
       max(delay) AS max_delay_seconds FROM r GROUP BY month
