SELECT check_name, file_id, line, coalesce(len(f), 0)::INT AS field_count,
    CASE
        WHEN line IS NULL THEN 'null_line'
        WHEN len(f) <> width THEN 'field_count'
        WHEN n[one] IS NULL OR n[other] IS NULL THEN 'bad_number'
    END AS reason
FROM numeric_fields
JOIN (
    VALUES ('value', 'transactions', 15, 8, 8), ('gas', 'transactions', 15, 9, 10),
        ('weight', 'blocks', 19, 13, 13)
) AS checks (check_name, source, width, one, other) USING (source)
WHERE reason IS NOT NULL
