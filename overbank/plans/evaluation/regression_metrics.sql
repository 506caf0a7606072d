WITH ranked AS (
    SELECT *, target_fraction >= 0.10 AS positive, pred_fraction >= 0.10 AS predicted,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM (SELECT DISTINCT * FROM patch_scores)
    WHERE split_name = 'validation' AND isfinite(target_fraction) AND isfinite(pred_fraction)
    WINDOW rising AS (PARTITION BY model_name, state ORDER BY pred_fraction)
)
SELECT model_name, state, count(*) AS row_count, avg(abs(pred_fraction - target_fraction)) AS mae,
       sqrt(avg((pred_fraction - target_fraction) ** 2)) AS rmse,
       if(count(DISTINCT pred_fraction) > 1 AND count(DISTINCT target_fraction) > 1,
          corr(pred_fraction, target_fraction), NULL) AS correlation,
       avg((positive = predicted)::INT) AS binary_accuracy,
       coalesce(avg(positive::INT) FILTER (predicted), 0) AS binary_precision,
       coalesce(avg(predicted::INT) FILTER (positive), 0) AS binary_recall,
       coalesce(2 * binary_precision * binary_recall / nullif(binary_precision + binary_recall, 0), 0) AS binary_f1,
       (avg(mid_rank) FILTER (positive) - (count(*) FILTER (positive) + 1) / 2)
           / nullif(count(*) FILTER (NOT positive), 0) AS binary_roc_auc
FROM ranked
GROUP BY model_name, state
