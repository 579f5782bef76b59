WITH RECURSIVE {landed_bars},
d AS (
    SELECT ticker, ts, row_number() OVER w - 1 AS rn,
           greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) AS tr,
           CASE WHEN high - lag(high) OVER w > 0 AND high - lag(high) OVER w > lag(low) OVER w - low
                THEN high - lag(high) OVER w ELSE 0.0 END AS pdm,
           CASE WHEN lag(low) OVER w - low > 0 AND lag(low) OVER w - low > high - lag(high) OVER w
                THEN lag(low) OVER w - low ELSE 0.0 END AS mdm
    FROM canonical WINDOW w AS (PARTITION BY ticker ORDER BY ts)
),
seed AS (
    SELECT ticker, sum(pdm) AS sp, sum(mdm) AS sm, sum(tr) AS st FROM d WHERE rn BETWEEN 1 AND 13
    GROUP BY ticker HAVING count(*) = 13
),
smooth(ticker, rn, sp, sm, st) AS (
    SELECT ticker, 13, sp, sm, st FROM seed
    UNION ALL
    SELECT s.ticker, s.rn + 1, s.sp - s.sp / 14 + d.pdm, s.sm - s.sm / 14 + d.mdm, s.st - s.st / 14 + d.tr
    FROM smooth s JOIN d ON d.ticker = s.ticker AND d.rn = s.rn + 1
)
SELECT d.ticker, d.ts, s.sp AS dm, s.sm AS minus_di, s.sm AS minus_dm,
       CASE WHEN d.rn >= 14 THEN CASE WHEN s.st = 0 THEN 0.0 ELSE 100.0 * s.sp / s.st END END AS plus_di,
       CASE WHEN d.rn >= 14 THEN CASE WHEN s.st = 0 THEN 0.0 ELSE 100.0 * s.sm / s.st END END AS minus_di_true
FROM d LEFT JOIN smooth s ON s.ticker = d.ticker AND s.rn = d.rn
