SELECT miner, min(block_number) AS first_block, max(block_number) AS last_block,
    last_block - first_block + 1 AS streak_length
FROM (
    SELECT *, block_number - dense_rank() OVER (PARTITION BY miner ORDER BY block_number) AS run
    FROM blocks
)
GROUP BY miner, run
HAVING streak_length >= 3
