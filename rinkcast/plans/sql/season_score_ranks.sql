WITH {{box}}, {{wide}}, {{pairs}}, {{panel}}
SELECT playerId, season, Fantasy_Points,
       CASE WHEN Fantasy_Points IS NULL THEN NULL
            ELSE rank() OVER (PARTITION BY season, Fantasy_Points IS NULL ORDER BY Fantasy_Points DESC) END AS rank,
       count(Fantasy_Points) OVER (PARTITION BY season) AS n_ranked
FROM panel
