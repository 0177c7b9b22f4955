SELECT replay_id, slot,
    (SELECT count(*) FROM population c WHERE c.playlist_id = p.playlist_id AND c.tier = p.tier) AS cohort_size,
    goals_pct, saves_pct, assists_pct,
    coalesce(goals_pct > 0.85 OR saves_pct > 0.85 OR assists_pct > 0.85, false) AS standout
FROM players p JOIN role_percentiles USING (replay_id, slot)
