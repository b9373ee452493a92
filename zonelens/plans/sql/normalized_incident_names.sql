SELECT lower(regexp_replace({{trimmed(acci_name)}}, '[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+', ' ', 'g')) AS name_key,
       count(*) AS incidents, count(DISTINCT acci_name) AS spellings
FROM incident_reports GROUP BY name_key
