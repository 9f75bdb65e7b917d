SELECT row_number() OVER (ORDER BY sum(n[13]) DESC, f[10])::INT AS rank,
    f[10] AS miner, sum(n[13]) AS total_weight
FROM numeric_fields
WHERE source = 'blocks' AND len(f) = 19 AND n[13] IS NOT NULL
GROUP BY f[10]
QUALIFY rank <= 10
