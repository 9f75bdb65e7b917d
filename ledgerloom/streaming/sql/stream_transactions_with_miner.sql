SELECT DISTINCT hash, t.block_hash, t.landed_on, fee::DECIMAL(38, 0) AS fee, miner
FROM transactions AS t
LEFT JOIN blocks AS b ON b.block_hash = t.block_hash AND abs(b.landed_on - t.landed_on) <= 7
