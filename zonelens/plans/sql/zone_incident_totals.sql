SELECT community, count(*) AS incident_count FROM {{zoned_incidents}} GROUP BY community
