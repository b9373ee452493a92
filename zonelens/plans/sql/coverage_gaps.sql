WITH t AS (SELECT * FROM {{weekly_totals}}),
e AS (SELECT *, week_index - row_number() OVER (ORDER BY week_index) AS g FROM t WHERE accident_count = 0),
m AS (SELECT median(accident_count) AS m FROM t WHERE accident_count > 0)
SELECT 'empty_run' AS kind, min(week_index) AS first_week, max(week_index) AS last_week, CAST(count(*) AS INTEGER) AS weeks,
       min(week_start) AS first_start FROM e GROUP BY g
UNION ALL
SELECT 'drop', week_index, week_index, 1, week_start FROM t, m WHERE accident_count > 0 AND accident_count < 0.5 * m.m
