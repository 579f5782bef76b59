WITH {landed_bars},
lagged AS (SELECT ticker, ts, close, lag(close, 10) OVER (PARTITION BY ticker ORDER BY ts) AS c10 FROM canonical)
SELECT ticker, ts, close - c10 AS mom,
       CASE WHEN c10 = 0 THEN 0.0 ELSE 100.0 * (close / c10 - 1) END AS roc,
       CASE WHEN c10 = 0 THEN 0.0 ELSE (close - c10) / c10 END AS rocp,
       CASE WHEN c10 = 0 THEN 0.0 ELSE close / c10 END AS rocr,
       CASE WHEN c10 = 0 THEN 0.0 ELSE 100.0 * close / c10 END AS rocr100
FROM lagged
