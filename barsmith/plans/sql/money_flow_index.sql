WITH {landed_bars},
tp AS (
    SELECT ticker, ts, (high + low + close) / 3 AS tp, (high + low + close) / 3 * coalesce(volume, 0) AS flow,
           row_number() OVER (PARTITION BY ticker ORDER BY ts) - 1 AS rn
    FROM canonical
),
dir AS (
    SELECT *, CASE WHEN tp > lag(tp) OVER (PARTITION BY ticker ORDER BY ts) THEN flow ELSE 0 END AS pos,
              CASE WHEN tp < lag(tp) OVER (PARTITION BY ticker ORDER BY ts) THEN flow ELSE 0 END AS neg
    FROM tp
),
sums AS (
    SELECT *, sum(pos) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS p,
              sum(neg) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS n
    FROM dir
)
SELECT ticker, ts, CASE WHEN rn >= 14 THEN CASE WHEN p + n < 1 THEN 0.0 ELSE 100.0 * p / (p + n) END END AS mfi
FROM sums
