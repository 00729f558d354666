WITH {{box}}, {{wide}}, {{namekey}}
SELECT * FROM nk_pairs
