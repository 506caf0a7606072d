SELECT state, event_year, count(*) AS count, avg(share) AS mean, stddev_samp(share) AS std, min(share) AS min,
       quantile_cont(share, 0.25) AS p25, median(share) AS median, quantile_cont(share, 0.75) AS p75, max(share) AS max
FROM (SELECT *, list_avg(flood_mask) AS share FROM patches)
GROUP BY ALL
