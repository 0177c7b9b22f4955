SELECT replay_id, playlist_id, tier, count(*)::INT AS players,
    count(predicted_tier)::INT AS predicted_players, match_tier, match_tier - tier AS tier_gap
FROM scored
GROUP BY replay_id, playlist_id, tier, match_tier
