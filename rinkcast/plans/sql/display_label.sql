WITH {{box}}, {{wide}}, {{pairs}}, {{panel}}
SELECT playerId, season,
       concat_ws('_', coalesce(name, 'nan'), coalesce(team, 'nan'), coalesce(CAST(season AS VARCHAR), 'nan'),
                 coalesce(position, 'nan')) AS label
FROM panel
