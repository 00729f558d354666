WITH {{box}}, {{wide}}, {{pairs}}, {{panel}}
SELECT * FROM panel
