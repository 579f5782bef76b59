WITH RECURSIVE {landed_bars},
d AS (SELECT ticker, ts, close, row_number() OVER (PARTITION BY ticker ORDER BY ts) - 1 AS rn FROM canonical),
s1 AS (SELECT ticker, avg(close) AS e FROM d WHERE rn BETWEEN 0 AND 29 GROUP BY ticker HAVING count(*) = 30),
e1(ticker, rn, e) AS (
    SELECT ticker, 29, e FROM s1
    UNION ALL
    SELECT x.ticker, x.rn + 1, x.e + (2.0 / 31) * (d.close - x.e) FROM e1 x JOIN d ON d.ticker = x.ticker AND d.rn = x.rn + 1
),
s2 AS (SELECT ticker, avg(e) AS e FROM e1 WHERE rn BETWEEN 29 AND 58 GROUP BY ticker HAVING count(*) = 30),
e2(ticker, rn, e) AS (
    SELECT ticker, 58, e FROM s2
    UNION ALL
    SELECT x.ticker, x.rn + 1, x.e + (2.0 / 31) * (y.e - x.e) FROM e2 x JOIN e1 y ON y.ticker = x.ticker AND y.rn = x.rn + 1
),
s3 AS (SELECT ticker, avg(e) AS e FROM e2 WHERE rn BETWEEN 58 AND 87 GROUP BY ticker HAVING count(*) = 30),
e3(ticker, rn, e) AS (
    SELECT ticker, 87, e FROM s3
    UNION ALL
    SELECT x.ticker, x.rn + 1, x.e + (2.0 / 31) * (y.e - x.e) FROM e3 x JOIN e2 y ON y.ticker = x.ticker AND y.rn = x.rn + 1
),
r AS (SELECT ticker, rn, e, lag(e) OVER (PARTITION BY ticker ORDER BY rn) AS prev FROM e3)
SELECT d.ticker, d.ts,
       CASE WHEN d.rn >= 88 THEN CASE WHEN r.prev = 0 THEN 0.0 ELSE 100.0 * (r.e - r.prev) / r.prev END END AS trix
FROM d LEFT JOIN r ON r.ticker = d.ticker AND r.rn = d.rn
