SELECT community, CAST(hour(t) AS INTEGER) AS hour, count(*) AS incident_count FROM {{strict_zoned}} GROUP BY ALL
