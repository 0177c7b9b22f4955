WITH counted AS (
    SELECT slot, tag_list FROM test_rows t JOIN tagged USING (replay_id) WHERE t.playlist_id = 'ranked-doubles'
), counts AS (
    SELECT tag, count(*) AS n,
        (SELECT count(*) FROM counted WHERE slot = 0) AS total_replays,
        (SELECT count(*) FROM counted) AS total_players
    FROM (SELECT unnest(tag_list) AS tag FROM counted)
    GROUP BY tag
)
SELECT *, 100 * n / total_players AS pct,
    printf('%.2f%%', floor(10000 * n / total_players + 0.5) / 100) AS pct_text,
    row_number() OVER (ORDER BY n DESC, tag)::INT AS position
FROM counts
