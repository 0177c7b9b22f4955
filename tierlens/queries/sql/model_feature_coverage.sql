SELECT m.playlist_id, m.position, m.feature,
    (SELECT count(*) FROM tree_nodes n WHERE n.playlist_id = m.playlist_id AND n.feature = m.position) AS split_count,
    count(slot) AS player_rows,
    count(slot) FILTER (inputs[m.position + 1] IS NULL) AS missing_rows,
    count(slot) FILTER (inputs[m.position + 1] IS NULL AND len(inputs) - list_count(inputs) > 3) AS withheld_rows
FROM (
    SELECT playlist_id, (generate_subscripts(features, 1) - 1)::INT AS position, unnest(features) AS feature
    FROM tier_models
) m
LEFT JOIN model_inputs USING (playlist_id)
GROUP BY m.playlist_id, m.position, m.feature
