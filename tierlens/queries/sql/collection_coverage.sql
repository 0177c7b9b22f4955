SELECT season, playlist_id, rank_id, tier,
    (row_number() OVER (ORDER BY season, playlist_id, tier) - 1)::INT AS cell,
    count(replay_id) AS stored,
    greatest(200 - count(replay_id), 0) AS shortfall
FROM grid LEFT JOIN grid_replays USING (season, playlist_id, rank_id, tier)
GROUP BY season, playlist_id, rank_id, tier
