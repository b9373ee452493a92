SELECT week_index, rank, week_start, community, accident_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY week_index ORDER BY accident_count DESC, community) AS INTEGER) AS rank
  FROM {{panel}} WHERE accident_count > 0) WHERE rank <= 3
