SELECT t.replay_id, t.slot, t.team, t.name,
    (SELECT rank_id FROM rank_names r WHERE r.tier = t.predicted_tier) AS predicted_rank,
    (SELECT rank_id FROM rank_names r WHERE r.tier = t.match_tier) AS match_rank,
    m.min_rank.id AS real_rank, t.tags
FROM tagged t JOIN replays m ON m.id = t.replay_id
