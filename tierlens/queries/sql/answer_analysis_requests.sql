SELECT request_id, status, found_id, CASE WHEN status = 200 THEN winning_team END AS winner,
    match_tier, best_player_id, tag_count
FROM request_statuses LEFT JOIN analyzed_matches ON replay_id = found_id
