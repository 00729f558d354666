WITH {{box}}, {{wide}}, {{pairs}}, {{panel}}, {{identity}}
SELECT playerId, name FROM identity
