SELECT playlist_id, coalesce(strftime(match_time, '%Y-%m'), 'unknown') AS play_month,
    count(*) AS player_rows,
    count(*) - count(predicted_tier) AS withheld,
    avg(predicted_tier - tier) AS bias,
    avg(abs(predicted_tier - tier)) AS mae,
    avg((predicted_tier = tier)::INT) AS accuracy,
    avg((predicted_tier - tier > 5)::INT) AS smurf_rate
FROM predictions
GROUP BY ALL
