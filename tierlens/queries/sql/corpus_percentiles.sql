SELECT replay_id, slot,
    max(percentile) FILTER (statistic = 'stats_core_goals') AS goals_pct,
    max(percentile) FILTER (statistic = 'stats_core_saves') AS saves_pct,
    max(percentile) FILTER (statistic = 'stats_core_assists') AS assists_pct,
    max(percentile) FILTER (statistic = 'stats_core_score') AS score_pct,
    max(percentile) FILTER (statistic = 'stats_movement_avg_speed') AS speed_pct
FROM corpus_ranks
GROUP BY ALL
