SELECT replay_id, reason, CASE WHEN reason IS NULL THEN winning_team END AS winner,
    match_tier, best_slot, tag_count
FROM routes LEFT JOIN analyzed_matches USING (replay_id)
