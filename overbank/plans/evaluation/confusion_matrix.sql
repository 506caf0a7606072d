SELECT model_name,
       count(*) FILTER (NOT positive AND NOT predicted) AS tn, count(*) FILTER (NOT positive AND predicted) AS fp,
       count(*) FILTER (positive AND NOT predicted) AS fn, count(*) FILTER (positive AND predicted) AS tp
FROM classified_scores
WHERE split_name = 'validation'
GROUP BY ALL
