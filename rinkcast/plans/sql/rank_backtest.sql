WITH {{box}}, {{wide}}, {{pairs}}, {{panel}}, {{members}}, {{backtest}}
SELECT run_id, playerId, prediction, actual, predicted_rank, actual_rank, rank_gap FROM bt
