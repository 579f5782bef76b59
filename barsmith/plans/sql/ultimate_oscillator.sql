WITH {landed_bars},
p AS (
    SELECT ticker, ts, row_number() OVER w - 1 AS rn,
           close - least(low, lag(close) OVER w) AS bp,
           greatest(high, lag(close) OVER w) - least(low, lag(close) OVER w) AS tr
    FROM canonical WINDOW w AS (PARTITION BY ticker ORDER BY ts)
),
a AS (
    SELECT ticker, ts, rn,
           CASE WHEN sum(tr) OVER w7 = 0 THEN 0.0 ELSE sum(bp) OVER w7 / sum(tr) OVER w7 END AS a7,
           CASE WHEN sum(tr) OVER w14 = 0 THEN 0.0 ELSE sum(bp) OVER w14 / sum(tr) OVER w14 END AS a14,
           CASE WHEN sum(tr) OVER w28 = 0 THEN 0.0 ELSE sum(bp) OVER w28 / sum(tr) OVER w28 END AS a28
    FROM p
    WINDOW w7 AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w14 AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
           w28 AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
)
SELECT ticker, ts, CASE WHEN rn >= 28 THEN 100.0 * (4 * a7 + 2 * a14 + a28) / 7 END AS ultosc FROM a
