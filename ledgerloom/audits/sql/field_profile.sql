SELECT source, field_no::INT AS field_no, count(*) AS line_count,
    count(*) FILTER (text = '') AS empty_count,
    count(*) FILTER (regexp_full_match(text, '[0-9]+')) AS digits_count,
    max(length(text))::INT AS max_length, sum(length(text))::BIGINT AS total_length
FROM (
    SELECT source, unnest(f) AS text, generate_subscripts(f, 1) - 1 AS field_no
    FROM numeric_fields
    WHERE len(f) = if(source = 'transactions', 15, 19)
)
GROUP BY source, field_no
