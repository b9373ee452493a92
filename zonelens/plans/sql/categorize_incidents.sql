WITH r AS (SELECT row_number() OVER () AS rid, acci_id, acci_name FROM incident_reports),
m AS (SELECT r.rid, arg_min(c.rule_id, (c.priority, c.rule_id)) AS rule_id, arg_min(c.label, (c.priority, c.rule_id)) AS label
      FROM r JOIN category_rules c ON contains(lower(r.acci_name), c.keyword) GROUP BY r.rid)
SELECT r.acci_id, r.acci_name, m.rule_id, coalesce(m.label, 'Other') AS derived_category FROM r LEFT JOIN m ON m.rid = r.rid
