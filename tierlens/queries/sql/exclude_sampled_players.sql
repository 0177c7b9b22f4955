SELECT replay_id, slot, id, playlist_id, tier
FROM players
ANTI JOIN test_rows USING (replay_id, player_id)
ANTI JOIN population USING (replay_id, player_id)
