WITH {{lists}}
SELECT edition, pos, name, team, own_rank, outside_rank, rank_gap FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY edition ORDER BY rank_gap DESC, own_rank, name, team,
                                    own_list_id, outside_list_id) AS INTEGER) AS pos
  FROM compared WHERE rank_gap IS NOT NULL)
WHERE pos <= 10
