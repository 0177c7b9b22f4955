WITH both_sides AS (
    SELECT playlist_id, tier, statistic, value, true AS in_corpus FROM player_values
    UNION ALL
    SELECT playlist_id, tier, statistic, value, false FROM peer_values
), shares AS (
    SELECT playlist_id, tier, statistic,
        count(*) FILTER (in_corpus) OVER series AS corpus_n,
        count(*) FILTER (NOT in_corpus) OVER series AS population_n,
        count(*) FILTER (in_corpus) OVER (series ORDER BY value) / corpus_n AS corpus_share,
        count(*) FILTER (NOT in_corpus) OVER (series ORDER BY value) / population_n AS population_share
    FROM both_sides
    WHERE value IS NOT NULL
    WINDOW series AS (PARTITION BY playlist_id, tier, statistic)
)
SELECT playlist_id, tier, statistic, corpus_n, population_n,
    max(abs(corpus_share - population_share)) AS distance
FROM shares
WHERE corpus_n > 0 AND population_n > 0
GROUP BY ALL
