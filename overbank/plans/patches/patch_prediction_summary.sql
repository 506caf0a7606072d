SELECT state, event_year, count(*) AS patch_count, avg(list_avg(flood_mask)) AS label_flood_fraction,
       avg(predicted) AS pred_flood_fraction, avg((predicted >= 0.02)::INT) AS flood_rate
FROM patches
JOIN (SELECT patch_id, avg(probability) AS predicted FROM patch_mask_inference GROUP BY ALL) USING (patch_id)
GROUP BY ALL
