WITH {{members}}
SELECT m.run_id, m.horizon, m.family, m.member,
       count(DISTINCT r.playerId) AS n_players,
       count(DISTINCT CASE WHEN r.prediction IS NULL THEN r.playerId END) AS n_null
FROM members m LEFT JOIN mrows r USING (run_id, horizon, family, member)
GROUP BY m.run_id, m.horizon, m.family, m.member
