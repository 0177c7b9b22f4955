SELECT search_id,
    row_number() OVER (PARTITION BY search_id ORDER BY m.match_time DESC NULLS LAST, m.id)::INT AS position,
    m.id AS replay_id
FROM search_pages s
LEFT JOIN rank_names lowest ON lowest.rank_id = s.min_rank
LEFT JOIN rank_names highest ON highest.rank_id = s.max_rank
JOIN (
    SELECT id, match_time, season, playlist_id, pro, min_rank.tier AS min_tier, max_rank.tier AS max_tier,
        list_transform(roster, lambda p: p.name) AS names
    FROM matches
) m ON (s.season IS NULL OR s.season = 'f' || nullif(m.season, 0))
    AND (s.playlist_id IS NULL OR s.playlist_id = m.playlist_id)
    AND (s.pro IS NULL OR s.pro = m.pro)
    AND (s.min_rank IS NULL OR m.min_tier >= lowest.tier)
    AND (s.max_rank IS NULL OR m.max_tier <= highest.tier)
    AND (s.player_name IS NULL OR list_contains(m.names, s.player_name))
QUALIFY position <= s.max_hits
