SELECT replay_id, slot, playlist_id, tier, missing, raw_prediction, predicted_tier FROM predictions
