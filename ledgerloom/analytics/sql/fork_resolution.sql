WITH RECURSIVE descendants AS (
    SELECT block_hash AS origin, block_hash, block_number FROM current_blocks
    UNION ALL
    SELECT origin, child.block_hash, child.block_number
    FROM descendants AS parent
    JOIN current_blocks AS child
        ON child.parent_hash = parent.block_hash AND child.block_number = parent.block_number + 1
)
SELECT block_hash, block_number, miner, tip_number,
    tip_number < max(tip_number) OVER (PARTITION BY block_number) AS abandoned
FROM current_blocks
JOIN (SELECT origin, max(block_number) AS tip_number FROM descendants GROUP BY origin)
    ON origin = block_hash
