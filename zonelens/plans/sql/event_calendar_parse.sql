SELECT event, s AS start_time, e AS end_time, CAST(datediff('minute', s, e) AS BIGINT) AS duration_minutes,
       coalesce(e >= s, false) AS valid, traffic_impact
FROM (SELECT *, {{strict(start_text)}} AS s, {{strict(end_text)}} AS e FROM traffic_calendar)
