WITH {landed_bars},
means AS (
    SELECT ticker, ts, row_number() OVER w - 1 AS rn,
           avg(close) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS s12,
           avg(close) OVER (w ROWS BETWEEN 25 PRECEDING AND CURRENT ROW) AS s26
    FROM canonical WINDOW w AS (PARTITION BY ticker ORDER BY ts)
),
osc AS (
    SELECT ticker, ts, rn,
           CASE WHEN rn >= 25 THEN s12 - s26 END AS apo,
           CASE WHEN rn >= 25 THEN CASE WHEN s26 = 0 THEN 0.0 ELSE 100.0 * (s12 - s26) / s26 END END AS ppo
    FROM means
),
sig AS (
    SELECT *, CASE WHEN rn >= 33 THEN avg(apo) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) END AS macdsignal_ext
    FROM osc
)
SELECT ticker, ts, apo, ppo,
       CASE WHEN rn >= 33 THEN apo END AS macd_ext, macdsignal_ext,
       CASE WHEN rn >= 33 THEN apo - macdsignal_ext END AS macdhist_ext
FROM sig
