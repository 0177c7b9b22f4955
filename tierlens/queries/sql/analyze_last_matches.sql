SELECT l.name, l.replay_id, r.reason, t.slot, t.tier, t.predicted_tier, t.is_best, t.tags, t.match_tier
FROM last_matches l
JOIN routes r USING (replay_id)
LEFT JOIN tagged t USING (replay_id, name)
QUALIFY row_number() OVER (PARTITION BY l.name ORDER BY t.slot) = 1
