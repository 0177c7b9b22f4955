SELECT replay_id, season, playlist_id, rank_id,
    row_number() OVER (
        PARTITION BY season, playlist_id, rank_id ORDER BY match_time DESC NULLS LAST, replay_id
    )::INT AS position
FROM grid_replays
QUALIFY position <= 200
