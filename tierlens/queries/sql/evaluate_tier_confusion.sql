SELECT tier, predicted_tier AS prediction, count(*) AS n, tier = predicted_tier AS is_correct,
    row_number() OVER (PARTITION BY tier ORDER BY predicted_tier)::INT AS position
FROM test_rows t JOIN predictions USING (replay_id)
WHERE t.playlist_id = 'ranked-doubles' AND predicted_tier IS NOT NULL AND tier BETWEEN 1 AND 22
GROUP BY tier, predicted_tier
