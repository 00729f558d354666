WITH {{members}}
SELECT run_id, playerId, name, prediction_sum, n_predicted FROM sums
