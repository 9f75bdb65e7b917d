WITH gaps AS (
    SELECT block_number + 1 AS gap_start,
        lead(block_number) OVER (ORDER BY block_number) - 1 AS gap_end
    FROM blocks
    QUALIFY gap_start <= gap_end
)
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS missing_count,
    count(DISTINCT hash) AS orphan_transactions
FROM gaps LEFT JOIN transactions ON block_number BETWEEN gap_start AND gap_end
GROUP BY gap_start, gap_end
