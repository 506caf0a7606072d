WITH slices AS (
    SELECT * REPLACE (NULL AS state) FROM classified_scores
    UNION ALL
    SELECT * FROM classified_scores WHERE split_name = 'validation'
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(positive::INT) OVER (PARTITION BY model_name, split_name, state ORDER BY probability DESC)
               AS precision_here
    FROM slices
    WINDOW rising AS (PARTITION BY model_name, split_name, state ORDER BY probability)
), totals AS (
    SELECT model_name, split_name, state, count(*) AS row_count, avg(positive::INT) AS flood_rate,
           avg((positive = predicted)::INT) AS accuracy,
           coalesce(avg(positive::INT) FILTER (predicted), 0) AS precision,
           coalesce(avg(predicted::INT) FILTER (positive), 0) AS recall,
           count(*) FILTER (positive) AS p, count(*) FILTER (NOT positive) AS n,
           sum(mid_rank) FILTER (positive) AS rank_sum, avg(precision_here) FILTER (positive) AS mean_precision
    FROM ranked GROUP BY ALL
)
SELECT * EXCLUDE (p, n, rank_sum, mean_precision),
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
       (rank_sum - p * (p + 1) / 2) / nullif(p * n, 0) AS roc_auc,
       if(n > 0, mean_precision, NULL) AS average_precision
FROM totals
