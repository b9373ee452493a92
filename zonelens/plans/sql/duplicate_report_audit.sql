WITH r AS (SELECT * FROM incident_reports),
ids AS (SELECT acci_id, count(*) AS n, count(DISTINCT (acci_time, acci_name, acci_x, acci_y, category)) AS contents
        FROM r WHERE acci_id IS NOT NULL GROUP BY acci_id)
SELECT (SELECT count(*) FROM r) AS total_rows,
       (SELECT count(*) FROM r WHERE acci_id IS NULL) AS null_ids,
       (SELECT count(*) FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * FROM r)) AS exact_repeats,
       (SELECT count(*) FROM ids WHERE n >= 2) AS repeated_ids,
       (SELECT count(*) FROM ids WHERE contents > 1) AS conflicting_ids
