WITH {landed_bars}, {features}, {split},
test AS (
    SELECT f.ticker, f.growth_future_1h AS g FROM base_features f JOIN split s ON f.ticker = s.ticker AND f.ts = s.ts
    WHERE s.split = 'test' AND f.growth_future_1h IS NOT NULL
)
SELECT ticker, count(*) AS n, quantile_cont(g, 0.10) AS q10, quantile_cont(g, 0.95) AS q95 FROM test GROUP BY ticker
UNION ALL
SELECT 'ALL', count(*), quantile_cont(g, 0.10), quantile_cont(g, 0.95) FROM test HAVING count(*) > 0
