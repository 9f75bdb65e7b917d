SELECT address, n AS call_count, (sy * sxx - sx * sxy) / (n * sxx - sx * sx) AS intercept,
    (n * sxy - sx * sy) / (n * sxx - sx * sx) AS slope,
    slope * (n * sxy - sx * sy) / nullif(n * syy - sy * sy, 0) AS r_squared
FROM (
    SELECT address, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx,
        sum(x * y) AS sxy, sum(y * y) AS syy
    FROM (SELECT address, length(input) AS x, gas::HUGEINT AS y FROM calls)
    GROUP BY address
    HAVING count(*) >= 10 AND count(DISTINCT x) >= 2
)
