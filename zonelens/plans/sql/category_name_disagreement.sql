WITH r AS (SELECT row_number() OVER () AS rid, acci_name, category FROM incident_reports WHERE category IS NOT NULL),
m AS (SELECT r.rid, arg_min(c.label, (c.priority, c.rule_id)) AS label
      FROM r JOIN category_rules c ON contains(lower(r.acci_name), c.keyword) GROUP BY r.rid),
d AS (SELECT r.category, coalesce(m.label, 'Other') AS derived_category FROM r LEFT JOIN m ON m.rid = r.rid)
SELECT category, derived_category, count(*) AS rows FROM d WHERE category <> derived_category GROUP BY ALL
