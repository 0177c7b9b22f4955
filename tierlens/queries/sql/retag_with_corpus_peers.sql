SELECT replay_id, slot, tag, CASE WHEN n.percentile > 0.85 THEN 'insert' ELSE 'delete' END AS action,
    o.percentile AS old_pct, n.percentile AS new_pct
FROM (
    VALUES ('Striker', 'stats_core_goals'), ('Goalkeaper', 'stats_core_saves'), ('Playmaker', 'stats_core_assists')
) AS roles(tag, statistic)
JOIN cohort_ranks o USING (statistic)
JOIN corpus_ranks n USING (replay_id, slot, statistic)
JOIN predictions USING (replay_id, slot)
WHERE predicted_tier IS NOT NULL AND (o.percentile > 0.85) != (n.percentile > 0.85)
