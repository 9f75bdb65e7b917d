WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY address) AS size
    FROM (SELECT DISTINCT address, from_address FROM calls)
)
SELECT a.address AS address_a, b.address AS address_b, count(*) AS shared_senders,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM audiences AS a JOIN audiences AS b ON a.from_address = b.from_address AND a.address < b.address
GROUP BY a.address, b.address, a.size, b.size
HAVING count(*) >= 2 AND 5 * count(*) >= a.size + b.size - count(*)
