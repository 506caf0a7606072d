SELECT DISTINCT model_name, probability AS threshold,
       count(*) FILTER (positive) OVER above AS tp, count(*) FILTER (NOT positive) OVER above AS fp,
       tp / nullif(count(*) FILTER (positive) OVER model, 0) AS recall,
       fp / nullif(count(*) FILTER (NOT positive) OVER model, 0) AS false_positive_rate,
       tp / (tp + fp) AS precision
FROM classified_scores
WHERE split_name = 'validation'
WINDOW model AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY probability DESC)
