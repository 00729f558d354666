WITH {{members}}
SELECT run_id, playerId, count(prediction) AS n_predicted, min(prediction) AS min_prediction,
       max(prediction) AS max_prediction, stddev_pop(prediction) AS stddev_prediction
FROM mrows GROUP BY run_id, playerId
