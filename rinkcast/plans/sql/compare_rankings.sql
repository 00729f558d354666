WITH {{lists}}
SELECT * FROM compared
