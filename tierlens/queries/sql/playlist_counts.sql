SELECT playlist_id, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, playlist_id)::INT AS position
FROM test_rows
GROUP BY playlist_id
