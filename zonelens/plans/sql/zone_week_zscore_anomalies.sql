WITH p AS (SELECT * FROM {{panel}}),
s AS (SELECT community, count(*) AS n, avg(accident_count) AS zone_mean, stddev_samp(accident_count) AS zone_sd
      FROM p WHERE accident_count > 0 GROUP BY community)
SELECT p.community, p.week_index, p.accident_count, s.zone_mean, s.zone_sd, (p.accident_count - s.zone_mean) / s.zone_sd AS z
FROM p JOIN s ON s.community = p.community
WHERE s.n >= 3 AND s.zone_sd > 0 AND p.accident_count > s.zone_mean + 3 * s.zone_sd
