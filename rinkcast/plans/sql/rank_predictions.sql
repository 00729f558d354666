WITH {{members}}
SELECT run_id, horizon, family, member, playerId, prediction,
       CAST(row_number() OVER (PARTITION BY run_id, horizon, family, member
                               ORDER BY prediction DESC NULLS LAST, playerId) AS INTEGER) AS rank
FROM mrows
