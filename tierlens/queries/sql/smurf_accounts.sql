SELECT player_id, count(*) AS predicted_rows, count(*) FILTER (gap > 5) AS flagged_rows,
    flagged_rows / predicted_rows AS flagged_share, avg(gap) AS mean_gap, max(gap) AS max_gap,
    first(replay_id ORDER BY match_time DESC NULLS LAST, replay_id) FILTER (gap > 5) AS last_flagged_replay
FROM (SELECT *, predicted_tier - tier AS gap FROM predictions)
WHERE gap IS NOT NULL
GROUP BY player_id
HAVING count(DISTINCT replay_id) FILTER (gap > 5) >= 2
