WITH f AS (SELECT properties['CNAME_E'] AS n FROM zone_features WHERE properties['CNAME_E'] IS NOT NULL),
plain AS (SELECT DISTINCT upper({{trimmed(n)}}) AS k FROM f),
coll AS (SELECT DISTINCT upper(regexp_replace({{trimmed(n)}}, '[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+', ' ', 'g')) AS k FROM f),
p AS (SELECT DISTINCT name FROM zone_population WHERE name IS NOT NULL)
SELECT p.name,
       upper({{trimmed(p.name)}}) IN (SELECT k FROM plain) AS plain_match,
       upper(regexp_replace({{trimmed(p.name)}}, '[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+', ' ', 'g')) IN (SELECT k FROM coll) AS collapsed_match
FROM p
