WITH peers AS (FROM roster WHERE score IS NOT NULL AND salary > 0),
medians AS (
    SELECT score, count(*) AS n_peers, list(salary ORDER BY salary)[(count(*) + 1) // 2] AS peer_median
    FROM peers
    GROUP BY score
)
SELECT row_id, score, salary, peer_median, n_peers,
       if(salary > peer_median, 'high', 'low') AS direction
FROM peers JOIN medians USING (score)
WHERE salary >= peer_median::DECIMAL(28, 2) * 10 OR salary::DECIMAL(28, 2) * 10 <= peer_median
