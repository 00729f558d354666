WITH {{members}}
SELECT run_id, horizon, family, member, playerId, name, prediction FROM mrows
