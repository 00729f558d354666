WITH {{box}}, {{wide}}, {{pairs}}, {{unmatched}},
seasons AS (SELECT season FROM wide UNION SELECT season FROM box_distinct)
SELECT s.season,
       (SELECT count(*) FROM wide x WHERE x.season = s.season) AS n_situational,
       (SELECT count(*) FROM box_distinct x WHERE x.season = s.season) AS n_boxscore,
       (SELECT count(*) FROM pairs x WHERE x.season = s.season) AS n_pairs,
       (SELECT count(*) FROM situ_unmatched x WHERE x.season = s.season) AS n_situational_unmatched,
       (SELECT count(*) FROM box_unmatched x WHERE x.season = s.season) AS n_boxscore_unmatched
FROM seasons s
