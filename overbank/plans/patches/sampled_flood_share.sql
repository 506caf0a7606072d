WITH chunks AS (
    SELECT state, event_year, list(list_avg(flood_mask) ORDER BY local_patch) AS shares, least(count(*), 50) AS taken
    FROM patches GROUP BY state, event_year, chunk_id
), samples AS (
    SELECT state, event_year,
           unnest([shares[1 + i * (len(shares) - 1) // greatest(taken - 1, 1)] FOR i IN range(taken)]) AS share
    FROM chunks
)
SELECT state, sum(n)::BIGINT AS sampled_patches, avg(share) AS flood_share
FROM (SELECT state, event_year, count(*) AS n, avg(share) AS share FROM samples GROUP BY ALL)
GROUP BY ALL
