WITH lines AS (
    SELECT file_id, line_no::INT AS line_no, text,
        list_transform(
            regexp_extract_all(',' || text, ',("([^"]|"")*"?[^,]*|[^,]*)', 1),
            lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
        ) AS fields
    FROM player_csv_files, unnest(regexp_split_to_array(content, '\r?\n')) WITH ORDINALITY AS t(text, line_no)
), data_lines AS (
    SELECT d.file_id, d.line_no, d.fields, h.fields AS header
    FROM lines d JOIN lines h ON h.file_id = d.file_id AND h.line_no = 1
    WHERE d.line_no > 1 AND d.text != ''
), cells AS (
    SELECT file_id, line_no, name, cell,
        CASE WHEN kind = 'boolean' THEN (cell = 'True')::DOUBLE
            ELSE nullif(try_cast(cell AS DOUBLE), 'NaN') END AS number,
        CASE
            WHEN cell IS NULL OR kind = 'string' THEN true
            WHEN kind = 'boolean' THEN cell IN ('True', 'False')
            WHEN number IS NULL THEN lower(cell) = 'nan'
            WHEN kind = 'int' THEN number = floor(number) AND abs(number) < 2 ** 31
            WHEN kind = 'bigint' THEN number = floor(number) AND abs(number) < 2 ** 63
            ELSE true
        END AS fits,
        name LIKE 'stats%' OR name IN ('duration', 'start_time', 'end_time') AS measured
    FROM (
        SELECT file_id, line_no, replace(unnest(header), '.', '_') AS name, nullif(unnest(fields), '') AS cell
        FROM data_lines
    )
    JOIN (VALUES ${column_types}) AS known(name, kind) USING (name)
), statuses AS (
    SELECT file_id, line_no, CASE
        WHEN len(fields) != len(header) THEN 'bad_field_count'
        WHEN (file_id, line_no) IN (SELECT (file_id, line_no) FROM cells WHERE NOT fits) THEN 'bad_value'
        ELSE 'ok'
    END AS status
    FROM data_lines
)
SELECT file_id, line_no, status,
    max(cell) FILTER (name = 'id') AS id,
    max(cell) FILTER (name = 'date') AS date,
    max(cell) FILTER (name = 'playlist_id') AS playlist_id,
    (max(number) FILTER (name = 'tier'))::INT AS tier,
    max(number) FILTER (name = 'winner') = 1 AS winner,
    (max(number) FILTER (name = 'stats_demo_taken'))::BIGINT AS stats_demo_taken,
    CASE WHEN status = 'ok' THEN (count(number) FILTER (measured))::INT END AS value_count,
    CASE WHEN status = 'ok' THEN coalesce(sum(number) FILTER (measured), 0) END AS value_sum
FROM statuses LEFT JOIN (SELECT *, 'ok' AS status FROM cells) USING (file_id, line_no, status)
GROUP BY file_id, line_no, status
