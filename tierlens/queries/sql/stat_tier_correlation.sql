SELECT playlist_id, statistic, count(value) AS n,
    CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT tier) FILTER (value IS NOT NULL) > 1
        THEN corr(value, tier) END AS correlation,
    CASE WHEN count(DISTINCT tier) FILTER (value IS NOT NULL) > 1
        THEN regr_slope(value, tier) END AS change_per_tier
FROM player_values
GROUP BY playlist_id, statistic
