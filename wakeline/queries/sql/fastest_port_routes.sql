WITH RECURSIVE direct AS (
    SELECT from_port, to_port, list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS seconds
    FROM passages GROUP BY from_port, to_port
),
best(from_port, to_port, cost) USING KEY (from_port, to_port) AS (
    SELECT from_port, to_port, [seconds, 1] FROM direct
    UNION ALL
    SELECT longer.*
    FROM (SELECT b.from_port, d.to_port, min([cost[1] + seconds, cost[2] + 1]) AS cost
          FROM best b JOIN direct d ON d.from_port = b.to_port AND d.to_port != b.from_port
          GROUP BY b.from_port, d.to_port) longer
    LEFT JOIN recurring.best held USING (from_port, to_port)
    WHERE held.cost IS NULL OR longer.cost < held.cost
)
SELECT from_port, to_port, cost[1] AS total_seconds, cost[2]::INTEGER AS links FROM best
