SELECT name, replay_id, match_time, playlist_id FROM last_matches
