SELECT replay_id, slot, player_id, name, team, predicted_tier, stats_core_score AS score
FROM scored
WHERE is_best
