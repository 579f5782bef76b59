WITH {landed_bars},
numbered AS (SELECT ticker, ts, high, low, row_number() OVER (PARTITION BY ticker ORDER BY ts) - 1 AS rn FROM canonical),
ext AS (
    SELECT a.ticker, a.ts, a.rn,
           (SELECT max(b.rn) FROM numbered b WHERE b.ticker = a.ticker AND b.rn BETWEEN a.rn - 14 AND a.rn
              AND b.high = (SELECT max(c.high) FROM numbered c WHERE c.ticker = a.ticker AND c.rn BETWEEN a.rn - 14 AND a.rn)) AS hi_rn,
           (SELECT max(b.rn) FROM numbered b WHERE b.ticker = a.ticker AND b.rn BETWEEN a.rn - 14 AND a.rn
              AND b.low = (SELECT min(c.low) FROM numbered c WHERE c.ticker = a.ticker AND c.rn BETWEEN a.rn - 14 AND a.rn)) AS lo_rn
    FROM numbered a
)
SELECT ticker, ts,
       CASE WHEN rn >= 14 THEN 100.0 * (14 - (rn - lo_rn)) / 14 END AS aroon_1,
       CASE WHEN rn >= 14 THEN 100.0 * (14 - (rn - hi_rn)) / 14 END AS aroon_2,
       CASE WHEN rn >= 14 THEN 100.0 * (14 - (rn - hi_rn)) / 14 - 100.0 * (14 - (rn - lo_rn)) / 14 END AS aroonosc
FROM ext
