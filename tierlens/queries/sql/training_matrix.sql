SELECT replay_id, slot, playlist_id, tier, (count(*) - count(value))::INT AS filled,
    count(*)::INT AS feature_count, sum(value) AS feature_sum
FROM (
    SELECT replay_id, slot, playlist_id, tier, value
    FROM player_values
    QUALIFY avg((value IS NULL)::INT) OVER (PARTITION BY playlist_id, statistic) <= 0.02
    UNION ALL
    SELECT replay_id, slot, playlist_id, tier, unnest([duration, start_time, end_time, mvp::INT, winner::INT])
    FROM players
)
GROUP BY replay_id, slot, playlist_id, tier
