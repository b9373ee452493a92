SELECT community, CAST(t AS DATE) AS incident_date, count(*) AS incident_count FROM {{strict_zoned}} GROUP BY ALL
