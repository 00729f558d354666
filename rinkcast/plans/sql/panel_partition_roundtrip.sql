WITH {{box}}, {{wide}}, {{pairs}}, {{panel}}
SELECT * FROM panel WHERE season = (SELECT max(season) FROM panel)
