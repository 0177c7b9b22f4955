SELECT replay_id, playlist_id, reason IS NULL AS accepted, reason FROM routes
