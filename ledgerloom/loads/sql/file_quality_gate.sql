SELECT file_id, count(*) AS line_count,
    count(*) FILTER (NOT passes_value AND NOT passes_gas) AS dropped_count,
    count(*) FILTER (fatal) AS fatal_count, min(line) FILTER (fatal) AS first_fatal_line,
    fatal_count = 0 AS accepted
FROM (
    SELECT file_id, line,
        len(f) = 15 AND n[8] IS NOT NULL AS passes_value,
        len(f) = 15 AND n[9] IS NOT NULL AND n[10] IS NOT NULL AS passes_gas,
        i[12] IS NULL OR i[12] NOT BETWEEN -31536000 AND 3124223999 AS no_time,
        passes_value AND (i[8] IS NULL OR no_time)
            OR passes_gas AND (i[9] IS NULL OR i[10] IS NULL OR n[8] IS NULL OR no_time) AS fatal
    FROM numeric_fields
    WHERE source = 'transactions'
)
GROUP BY file_id
