SELECT CAST(i AS INTEGER) AS week_index, CAST(DATE '2023-03-09' + CAST(7 * (i - 1) AS INTEGER) AS DATE) AS week_start
FROM range(1, 82) t(i)
