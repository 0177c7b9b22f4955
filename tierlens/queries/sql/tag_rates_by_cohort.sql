SELECT playlist_id, tier, tag, count(*) AS players, count(*) FILTER (tag IN tag_list) AS tagged,
    avg((tag IN tag_list)::INT) AS rate,
    (SELECT count(*) FROM population c WHERE c.playlist_id = p.playlist_id AND c.tier = p.tier) AS cohort_size
FROM tagged p,
    unnest(['MVP', 'Winner', 'Smurf ?', 'Striker', 'Goalkeaper', 'Playmaker', 'Analyzer MVP']) AS t(tag)
WHERE predicted_tier IS NOT NULL
GROUP BY playlist_id, tier, tag
