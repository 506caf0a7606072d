-- Every stored value of every scene, once.
SELECT scene_id, (i // (height * width))::INT AS band,
       (32 * tile_row + i % (height * width) // width)::INT AS pixel_row,
       (32 * tile_col + i % width)::INT AS pixel_col, value::DOUBLE AS value
FROM (SELECT * EXCLUDE pixels, unnest(pixels) AS value, unnest(range(len(pixels))) AS i
      FROM (SELECT DISTINCT ON (scene_id, tile_row, tile_col) * FROM scene_tiles))
