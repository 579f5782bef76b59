WITH RECURSIVE {landed_bars},
d AS (SELECT ticker, ts, close, row_number() OVER (PARTITION BY ticker ORDER BY ts) - 1 AS rn FROM canonical),
seed AS (
    SELECT ticker, avg(close) FILTER (WHERE rn BETWEEN 14 AND 25) AS f, avg(close) FILTER (WHERE rn BETWEEN 0 AND 25) AS s
    FROM d GROUP BY ticker HAVING count(*) FILTER (WHERE rn BETWEEN 0 AND 25) = 26
),
lines(ticker, rn, f, s, ff, sf) AS (
    SELECT ticker, 25, f, s, f, s FROM seed
    UNION ALL
    SELECT l.ticker, l.rn + 1, l.f + (2.0 / 13) * (d.close - l.f), l.s + (2.0 / 27) * (d.close - l.s),
           l.ff + 0.15 * (d.close - l.ff), l.sf + 0.075 * (d.close - l.sf)
    FROM lines l JOIN d ON d.ticker = l.ticker AND d.rn = l.rn + 1
),
m AS (SELECT ticker, rn, f - s AS macd, ff - sf AS macd_fix FROM lines),
sig_seed AS (
    SELECT ticker, avg(macd) AS g, avg(macd_fix) AS gf FROM m WHERE rn BETWEEN 25 AND 33 GROUP BY ticker HAVING count(*) = 9
),
sig(ticker, rn, g, gf) AS (
    SELECT ticker, 33, g, gf FROM sig_seed
    UNION ALL
    SELECT s.ticker, s.rn + 1, s.g + 0.2 * (m.macd - s.g), s.gf + 0.2 * (m.macd_fix - s.gf)
    FROM sig s JOIN m ON m.ticker = s.ticker AND m.rn = s.rn + 1
)
SELECT d.ticker, d.ts,
       CASE WHEN d.rn >= 33 THEN m.macd END AS macd, g.g AS macdsignal, CASE WHEN d.rn >= 33 THEN m.macd - g.g END AS macdhist,
       CASE WHEN d.rn >= 33 THEN m.macd_fix END AS macd_fix, g.gf AS macdsignal_fix,
       CASE WHEN d.rn >= 33 THEN m.macd_fix - g.gf END AS macdhist_fix
FROM d LEFT JOIN m ON m.ticker = d.ticker AND m.rn = d.rn LEFT JOIN sig g ON g.ticker = d.ticker AND g.rn = d.rn
