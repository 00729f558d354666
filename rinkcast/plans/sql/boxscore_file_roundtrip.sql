WITH {{box}}
SELECT * FROM box
