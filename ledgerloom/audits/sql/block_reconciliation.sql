SELECT *,
    CASE
        WHEN claimed IS NULL THEN 'no_block'
        WHEN found < claimed THEN 'too_few'
        ELSE 'too_many'
    END AS problem
FROM (
    SELECT block_hash, min(transaction_count) AS claimed, count(DISTINCT hash) AS found
    FROM current_blocks FULL JOIN transactions USING (block_hash)
    GROUP BY ALL
)
WHERE claimed IS DISTINCT FROM found
