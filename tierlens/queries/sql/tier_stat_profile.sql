SELECT playlist_id, tier, statistic, count(value) AS n, avg(value) AS mean_value,
    stddev_pop(value) AS std_value, min(value) AS min_value, median(value) AS median_value,
    max(value) AS max_value
FROM player_values
GROUP BY ALL
