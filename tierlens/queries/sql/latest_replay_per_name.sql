SELECT name, replay_id, match_time, replay_count FROM last_matches
