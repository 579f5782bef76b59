WITH {landed_bars},
ext AS (
    SELECT ticker, ts, close, row_number() OVER w - 1 AS rn,
           max(high) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS hh5,
           min(low) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ll5,
           max(high) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS hh14,
           min(low) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS ll14
    FROM canonical WINDOW w AS (PARTITION BY ticker ORDER BY ts)
),
k AS (
    SELECT ticker, ts, rn,
           CASE WHEN rn >= 4 THEN CASE WHEN hh5 = ll5 THEN 0.0 ELSE 100.0 * (close - ll5) / (hh5 - ll5) END END AS k,
           CASE WHEN rn >= 13 THEN CASE WHEN hh14 = ll14 THEN 0.0 ELSE -100.0 * (hh14 - close) / (hh14 - ll14) END END AS willr
    FROM ext
),
d AS (
    SELECT *, avg(k) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS kd FROM k
),
s AS (
    SELECT *, avg(kd) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ks FROM d
)
SELECT ticker, ts,
       CASE WHEN rn >= 8 THEN kd END AS slowk, CASE WHEN rn >= 8 THEN ks END AS slowd,
       CASE WHEN rn >= 6 THEN k END AS fastk, CASE WHEN rn >= 6 THEN kd END AS fastd,
       willr
FROM s
