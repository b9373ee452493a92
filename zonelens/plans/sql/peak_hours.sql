WITH c AS (SELECT day_type, CAST(h AS INTEGER) AS hour, count(*) AS n FROM {{strict_reports}} GROUP BY day_type, h)
SELECT day_type, arg_min(hour, (-n, hour)) AS busiest_hour, max(n) AS busiest_count,
       arg_min(hour, (n, hour)) AS quietest_hour, min(n) AS quietest_count
FROM c GROUP BY day_type
