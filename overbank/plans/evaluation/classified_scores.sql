SELECT model_name, state, split_name, probability, target_fraction >= 0.01 AS positive, probability >= 0.5 AS predicted
FROM (SELECT DISTINCT * FROM patch_scores)
WHERE isfinite(target_fraction) AND isfinite(probability)
