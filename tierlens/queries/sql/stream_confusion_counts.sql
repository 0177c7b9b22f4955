SELECT playlist_id, tier, predicted_tier AS prediction, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY playlist_id, tier) AS share
FROM predictions
WHERE predicted_tier IS NOT NULL
GROUP BY playlist_id, tier, predicted_tier
