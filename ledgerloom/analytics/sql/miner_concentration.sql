SELECT month_start, sum(made)::BIGINT AS block_count, count(*) AS miner_count,
    arg_min(miner, place) AS top_miner, max(weight / total) AS top_share,
    sum((weight / total) ** 2) AS concentration,
    min(place) FILTER (2 * cumulative > total) AS miners_for_majority
FROM (
    SELECT month_start, miner, count(*) AS made, sum(b.weight) AS weight,
        sum(sum(b.weight)) OVER (PARTITION BY month_start) AS total,
        sum(sum(b.weight)) OVER by_weight AS cumulative, row_number() OVER by_weight AS place
    FROM current_blocks AS b
    GROUP BY month_start, miner
    WINDOW by_weight AS (PARTITION BY month_start ORDER BY sum(b.weight) DESC, miner)
)
WHERE total > 0
GROUP BY month_start
