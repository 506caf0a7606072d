SELECT patch_id, i::INT AS pixel_index,
       1 / (1 + exp(6 - 25 * (s1_pre[i + 1]::DOUBLE - s1_flood[i + 1] + s1_pre[area + i + 1] - s1_flood[area + i + 1])))
           AS probability,
       (probability >= 0.5)::INT AS predicted_mask
FROM (SELECT patch_id, s1_pre, s1_flood, len(dem) AS area, unnest(range(len(dem))) AS i FROM patches)
