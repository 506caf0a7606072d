WITH pixels AS (
    SELECT state, event_year, patch_id, flood_mask[pixel_index + 1] AS y, probability AS p,
           least(greatest(p, 1e-7), 1 - 1e-7) AS clipped
    FROM patches JOIN patch_mask_inference USING (patch_id)
), by_patch AS (
    SELECT state, event_year, count(*) AS patch_count, avg(dice) AS dice_mean
    FROM (SELECT state, event_year, patch_id, (2 * sum(y * p) + 1) / (sum(y) + sum(p) + 1) AS dice
          FROM pixels GROUP BY ALL)
    GROUP BY ALL
)
SELECT state, event_year, patch_count, dice_mean,
       (2 * sum(y * p) + 1e-6) / (sum(y) + sum(p) + 1e-6) AS dice_pooled,
       (count(*) FILTER (y = 1 AND p > 0.5) + 1e-6) / (count(*) FILTER (y = 1 OR p > 0.5) + 1e-6) AS iou,
       avg(((y = 1) = (p > 0.5))::INT) AS pixel_accuracy,
       avg(-(y * ln(clipped) + (1 - y) * ln(1 - clipped))) + 1 - dice_mean AS loss
FROM pixels JOIN by_patch USING (state, event_year)
GROUP BY state, event_year, patch_count, dice_mean
