WITH dealt AS (
    SELECT playlist_id, tier,
        CASE WHEN i < 3000 // tier_count THEN 'population'
            WHEN i < 2 * (3000 // tier_count) THEN 'test' ELSE 'train' END AS split
    FROM strata, unnest(range(size)) AS t(i)
)
SELECT split, 'tier' AS dimension, tier::VARCHAR AS member, count(*) AS n FROM dealt GROUP BY split, tier
UNION ALL
SELECT split, 'playlist', playlist_id, count(*) FROM dealt GROUP BY split, playlist_id
UNION ALL
SELECT split, 'all', 'all', count(*) FROM dealt GROUP BY split
