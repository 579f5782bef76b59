WITH RECURSIVE {landed_bars},
d AS (
    SELECT ticker, ts, row_number() OVER w - 1 AS rn,
           greatest(close - lag(close) OVER w, 0) AS gain, greatest(lag(close) OVER w - close, 0) AS loss
    FROM canonical WINDOW w AS (PARTITION BY ticker ORDER BY ts)
),
seed AS (
    SELECT ticker, avg(gain) AS g, avg(loss) AS l FROM d WHERE rn BETWEEN 1 AND 14 GROUP BY ticker HAVING count(*) = 14
),
smooth(ticker, rn, g, l) AS (
    SELECT ticker, 14, g, l FROM seed
    UNION ALL
    SELECT s.ticker, s.rn + 1, s.g + (d.gain - s.g) / 14, s.l + (d.loss - s.l) / 14
    FROM smooth s JOIN d ON d.ticker = s.ticker AND d.rn = s.rn + 1
)
SELECT d.ticker, d.ts,
       CASE WHEN s.g + s.l = 0 THEN 0.0 ELSE 100.0 * s.g / (s.g + s.l) END AS rsi,
       CASE WHEN s.g + s.l = 0 THEN 0.0 ELSE 100.0 * (s.g - s.l) / (s.g + s.l) END AS cmo
FROM d LEFT JOIN smooth s ON s.ticker = d.ticker AND s.rn = d.rn
