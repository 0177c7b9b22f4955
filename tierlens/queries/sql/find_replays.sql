SELECT search_name,
    row_number() OVER (PARTITION BY search_name ORDER BY match_time DESC NULLS LAST, id)::INT AS position,
    id AS replay_id, link, playlist_id, match_time
FROM (
    SELECT 'download' AS search_name, 200 AS wanted, id, link, playlist_id, match_time
    FROM matches
    WHERE season = 15 AND pro AND playlist_id IN ('ranked-doubles', 'ranked-duels', 'ranked-standard')
        AND (SELECT tier FROM rank_names WHERE rank_id = 'champion-1') BETWEEN max_rank.tier AND min_rank.tier
    UNION ALL
    SELECT 'last', 1, id, link, playlist_id, match_time
    FROM matches
    WHERE list_contains(list_transform(roster, lambda p: p.name), 'Zelvorqui Relay')
)
QUALIFY position <= wanted
