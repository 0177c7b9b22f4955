SELECT playlist_id, tier, coalesce(size, 0) AS players, t.tier_count, 3000 // t.tier_count AS quota,
    greatest(2 * quota - coalesce(size, 0), 0) AS shortfall, shortfall = 0 AS can_split
FROM (SELECT DISTINCT playlist_id FROM strata)
CROSS JOIN (SELECT DISTINCT tier, tier_count FROM strata) t
LEFT JOIN strata USING (playlist_id, tier)
