WITH RECURSIVE
typical AS (
    SELECT playlist_id, tier, statistic, list_sort(peers)[(len(peers) + 1) // 2] AS substitute,
        list_position(features, statistic) - 1 AS replaced
    FROM peer_lists JOIN tier_models USING (playlist_id)
    WHERE list_contains(features, statistic)
),
-- Every tree is walked again for each statistic of each player, with that statistic replaced.
trials AS (
    SELECT replay_id, slot, playlist_id, statistic, replaced, substitute, tree, node
    FROM predictions JOIN typical USING (playlist_id, tier) JOIN tree_nodes USING (playlist_id)
    WHERE node = 0 AND inputs[replaced + 1] IS NOT NULL
    UNION ALL
    SELECT replay_id, slot, playlist_id, statistic, replaced, substitute, tree,
        CASE WHEN if(feature = replaced, substitute, coalesce(input, 0)) <= threshold
            THEN left_child ELSE right_child END
    FROM trials
    JOIN tree_nodes USING (playlist_id, tree, node)
    JOIN (
        SELECT replay_id, slot, generate_subscripts(inputs, 1) - 1 AS feature, unnest(inputs) AS input
        FROM model_inputs
    ) USING (replay_id, slot, feature)
),
changed AS (
    SELECT replay_id, slot, statistic, sum(value) / count(*) AS prediction
    FROM trials JOIN tree_nodes USING (playlist_id, tree, node)
    WHERE feature IS NULL
    GROUP BY ALL
)
SELECT replay_id, slot, predicted_tier,
    (count(*) FILTER (effect > 0))::INT AS lifting,
    (count(*) FILTER (effect < 0))::INT AS lowering,
    first(statistic ORDER BY effect DESC, statistic) FILTER (effect > 0) AS strength,
    max(effect) FILTER (effect > 0) AS strength_effect,
    first(statistic ORDER BY effect, statistic) FILTER (effect < 0) AS weakness,
    min(effect) FILTER (effect < 0) AS weakness_effect
FROM (
    SELECT replay_id, slot, predicted_tier, statistic, raw_prediction - prediction AS effect
    FROM predictions LEFT JOIN changed USING (replay_id, slot)
    WHERE predicted_tier IS NOT NULL
)
GROUP BY ALL
