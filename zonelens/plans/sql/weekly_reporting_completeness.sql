WITH moments AS (
  SELECT i, CAST(DATE '2023-03-09' + CAST(7 * i AS INTEGER) AS TIMESTAMP) AS moment FROM range(1, 89) t(i) UNION ALL SELECT 999, TIMESTAMP '9999-01-01'
), rows_then AS (
  SELECT i, acci_id, arg_max(acci_time, struct_pack(received_at, source_file, a := coalesce(acci_time, ''), b := coalesce(acci_name, ''), c := coalesce(category, ''),
                                                  d := coalesce(acci_x, -1e9), e := coalesce(acci_y, -1e9))) AS acci_time
  FROM incident_reports JOIN moments ON received_at < moment WHERE acci_id IS NOT NULL GROUP BY i, acci_id
), counted AS (
  SELECT i, CAST(floor(datediff('day', DATE '2023-03-09', CAST({{flex(acci_time)}} AS DATE)) / 7.0) AS INTEGER) + 1 AS week_index, count(*) AS n
  FROM rows_then GROUP BY ALL
)
SELECT w.week_index, CAST(k AS INTEGER) AS weeks_later, CAST(week_start + CAST(7 * k AS INTEGER) AS TIMESTAMP) AS as_of,
       CAST(coalesce(a.n, 0) AS BIGINT) AS known_count, CAST(coalesce(z.n, 0) AS BIGINT) AS final_count, coalesce(a.n, 0) / z.n AS completeness
FROM {{weeks}} w CROSS JOIN range(1, 9) t(k)
LEFT JOIN counted a ON a.week_index = w.week_index AND a.i = w.week_index + k - 1
LEFT JOIN counted z ON z.week_index = w.week_index AND z.i = 999
