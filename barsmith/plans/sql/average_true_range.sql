WITH RECURSIVE {landed_bars},
d AS (
    SELECT ticker, ts, close, row_number() OVER w - 1 AS rn,
           greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) AS tr
    FROM canonical WINDOW w AS (PARTITION BY ticker ORDER BY ts)
),
seed AS (SELECT ticker, avg(tr) AS a FROM d WHERE rn BETWEEN 1 AND 14 GROUP BY ticker HAVING count(*) = 14),
smooth(ticker, rn, a) AS (
    SELECT ticker, 14, a FROM seed
    UNION ALL
    SELECT s.ticker, s.rn + 1, s.a + (d.tr - s.a) / 14 FROM smooth s JOIN d ON d.ticker = s.ticker AND d.rn = s.rn + 1
)
SELECT d.ticker, d.ts, s.a AS atr, CASE WHEN d.close = 0 THEN 0.0 ELSE 100.0 * s.a / d.close END AS natr
FROM d LEFT JOIN smooth s ON s.ticker = d.ticker AND s.rn = d.rn
