WITH {landed_bars},
tp AS (SELECT ticker, ts, (high + low + close) / 3 AS tp, row_number() OVER (PARTITION BY ticker ORDER BY ts) - 1 AS rn FROM canonical),
m AS (SELECT *, avg(tp) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS m FROM tp),
md AS (
    SELECT a.ticker, a.ts, a.rn, a.tp, a.m,
           (SELECT avg(abs(b.tp - a.m)) FROM tp b WHERE b.ticker = a.ticker AND b.rn BETWEEN a.rn - 13 AND a.rn) AS md
    FROM m a
)
SELECT ticker, ts, CASE WHEN rn >= 13 THEN CASE WHEN md = 0 THEN 0.0 ELSE (tp - m) / (0.015 * md) END END AS cci FROM md
