SELECT playlist_id, tier, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
    count(*) AS rows_after, count(DISTINCT player_id) AS accounts, coalesce(sum(goals), 0)::BIGINT AS goals
FROM (
    SELECT playlist_id, tier, player_id, stats_core_goals AS goals, false AS added FROM players
    UNION ALL
    SELECT playlist_id, tier, player_id, goals, true FROM fetched_players
)
GROUP BY playlist_id, tier
