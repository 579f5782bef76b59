WITH {landed_bars}, {split},
fx AS (
    SELECT ticker, ts,
           CASE WHEN count(high) OVER (w ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING) = 30
                THEN max(high) OVER (w ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING) / close END AS max_ratio,
           CASE WHEN count(low) OVER (w ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING) = 30
                THEN min(low) OVER (w ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING) / close END AS min_ratio
    FROM canonical WINDOW w AS (PARTITION BY ticker ORDER BY ts)
),
test AS (SELECT fx.* FROM fx JOIN split s ON fx.ticker = s.ticker AND fx.ts = s.ts WHERE s.split = 'test')
SELECT ticker, count(*) AS rows, count_if(max_ratio >= 1.02) / count(*) AS take_rate, count_if(min_ratio <= 1.0) / count(*) AS stop_rate
FROM test GROUP BY ticker
UNION ALL
SELECT 'ALL', count(*), count_if(max_ratio >= 1.02) / count(*), count_if(min_ratio <= 1.0) / count(*) FROM test HAVING count(*) > 0
