WITH {{members}}
SELECT run_id, playerId, name,
       CASE WHEN n_predicted > 0 THEN prediction_sum / n_predicted END AS prediction,
       n_predicted AS n_members,
       CAST(row_number() OVER (PARTITION BY run_id
            ORDER BY CASE WHEN n_predicted > 0 THEN prediction_sum / n_predicted END DESC NULLS LAST, playerId) AS INTEGER) AS rank
FROM sums
