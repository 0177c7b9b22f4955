SELECT replay_id, slot, team, id AS player_key, predicted_tier, is_best, tags,
    winning_team AS winner, match_tier
FROM tagged JOIN routes USING (replay_id)
