WITH careers AS (
    SELECT player_id, count(DISTINCT replay_id) AS replay_count, count(*) AS appearances,
        count(*) FILTER (winner) AS wins,
        first(name ORDER BY match_time DESC NULLS LAST, replay_id, slot) AS latest_name,
        first(tier ORDER BY match_time DESC NULLS LAST, replay_id, slot) AS latest_tier,
        avg(predicted_tier) AS mean_predicted_tier,
        count(*) FILTER ('Analyzer MVP' IN tag_list) AS best_count,
        count(*) FILTER ('Striker' IN tag_list) AS striker,
        count(*) FILTER ('Goalkeaper' IN tag_list) AS keeper,
        count(*) FILTER ('Playmaker' IN tag_list) AS playmaker
    FROM tagged
    GROUP BY player_id
)
SELECT * EXCLUDE (striker, keeper, playmaker),
    CASE greatest(striker, keeper, playmaker)
        WHEN 0 THEN NULL WHEN striker THEN 'Striker' WHEN keeper THEN 'Goalkeaper' ELSE 'Playmaker'
    END AS main_role,
    greatest(striker, keeper, playmaker) AS role_count
FROM careers
