WITH marked AS (
    SELECT player_id, match_time, winner, predicted_tier,
        match_time > lag(match_time) OVER (PARTITION BY player_id ORDER BY match_time) + INTERVAL 30 MINUTE AS opens
    FROM predictions
    WHERE match_time IS NOT NULL
)
SELECT player_id, min(match_time) AS first_match, max(match_time) AS last_match, count(*) AS appearances,
    count(*) FILTER (winner) AS wins, avg(predicted_tier) AS mean_predicted_tier
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY player_id ORDER BY match_time) AS session FROM marked)
GROUP BY player_id, session
