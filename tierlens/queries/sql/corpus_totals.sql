WITH sizes AS (
    SELECT grouping(playlist_id) = 1 AS is_total, playlist_id,
        count(*) AS replay_count,
        coalesce(sum(len(roster)), 0)::BIGINT AS roster_entries,
        count(*) FILTER (flaw IS NULL) AS valid_replays,
        coalesce(sum(len(roster)) FILTER (flaw IS NULL), 0)::BIGINT AS player_rows
    FROM matches
    GROUP BY ROLLUP (playlist_id)
)
SELECT (row_number() OVER (ORDER BY is_total DESC, player_rows DESC, playlist_id NULLS LAST) - 1)::INT AS position,
    *,
    (SELECT count(DISTINCT player_id) FROM players p WHERE s.is_total OR p.playlist_id = s.playlist_id) AS accounts
FROM sizes s
