WITH {{lists}}
SELECT list_id, position, list_rank, player_name, team, pos, pos_rank FROM parsed
