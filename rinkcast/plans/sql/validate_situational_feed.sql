WITH {{situ_checked}}
SELECT DISTINCT playerId, season, situation, loaded_at, reason FROM checked WHERE reason IS NOT NULL
