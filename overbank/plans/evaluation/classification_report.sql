WITH classes AS (
    SELECT model_name, report_row,
           coalesce(hits / nullif(hits + false_alarms, 0), 0) AS precision,
           coalesce(hits / nullif(hits + misses, 0), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
           hits + misses AS support, (tp + tn) / (tp + tn + fp + fn) AS accuracy
    FROM (SELECT *, unnest(['flood', 'non_flood']) AS report_row, unnest([tp, tn]) AS hits,
                 unnest([fp, fn]) AS false_alarms, unnest([fn, fp]) AS misses
          FROM confusion_matrix)
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
