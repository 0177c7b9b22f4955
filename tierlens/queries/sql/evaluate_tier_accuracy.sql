SELECT playlist_id, count(*) AS pairs, avg(abs(predicted_tier - tier)) AS mae,
    avg((predicted_tier = tier)::INT) AS accuracy
FROM predictions SEMI JOIN test_rows USING (replay_id)
WHERE predicted_tier IS NOT NULL
GROUP BY playlist_id
