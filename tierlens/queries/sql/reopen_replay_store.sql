SELECT id, playlist_id, title, tier, match_time, players, stat_values FROM stored_documents
