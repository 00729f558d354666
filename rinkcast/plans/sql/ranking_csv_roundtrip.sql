WITH {{members}}
SELECT run_id, rank, playerId, name, prediction FROM avg_all
