SELECT replay_id, slot, player_id, playlist_id, row_number() OVER history AS match_no, predicted_tier,
    predicted_tier - lag(predicted_tier) OVER history AS tier_change,
    avg(predicted_tier) OVER (history ROWS 9 PRECEDING) AS form
FROM predictions
WHERE predicted_tier IS NOT NULL AND match_time IS NOT NULL
WINDOW history AS (PARTITION BY player_id, playlist_id ORDER BY match_time, replay_id, slot)
