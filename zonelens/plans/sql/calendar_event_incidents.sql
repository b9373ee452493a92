WITH ev AS (SELECT DISTINCT event, s AS start_time, e AS end_time
            FROM (SELECT event, {{strict(start_text)}} AS s, {{strict(end_text)}} AS e FROM traffic_calendar) WHERE e >= s),
i AS (SELECT t FROM (SELECT {{strict(acci_time)}} AS t FROM incident_reports) WHERE t IS NOT NULL),
c AS (SELECT ev.event, ev.start_time, ev.end_time, count(i.t) AS incidents
      FROM ev LEFT JOIN i ON i.t BETWEEN ev.start_time AND ev.end_time GROUP BY ALL)
SELECT event, start_time, end_time, incidents,
       incidents / ((epoch(end_time) - epoch(start_time)) / 3600.0 + 1 / 60.0) AS incidents_per_hour FROM c
