WITH {{members}}
SELECT * FROM avg_all
