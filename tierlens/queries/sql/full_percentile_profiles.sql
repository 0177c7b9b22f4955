SELECT replay_id, slot, statistic, percentile FROM cohort_ranks
