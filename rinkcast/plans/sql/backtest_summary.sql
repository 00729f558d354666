WITH {{box}}, {{wide}}, {{pairs}}, {{panel}}, {{members}}, {{backtest}}
SELECT run_id, count(*) AS n_players, avg(abs(prediction - actual)) AS mae,
       CASE WHEN min(predicted_rank) = max(predicted_rank) OR min(actual_rank) = max(actual_rank) THEN NULL
            ELSE corr(predicted_rank, actual_rank) END AS rank_corr,
       avg(abs(rank_gap)) AS mean_abs_rank_gap
FROM bt GROUP BY run_id
