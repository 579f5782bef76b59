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
),
di AS (
    SELECT ticker, rn, CASE WHEN st = 0 THEN 0.0 ELSE 100.0 * sp / st END AS p, CASE WHEN st = 0 THEN 0.0 ELSE 100.0 * sm / st END AS m
    FROM smooth WHERE rn >= 14
),
dxr(ticker, rn, dx) AS (
    SELECT ticker, rn, CASE WHEN p + m = 0 THEN 0.0 ELSE 100.0 * abs(p - m) / (p + m) END FROM di WHERE rn = 14
    UNION ALL
    SELECT x.ticker, x.rn + 1, CASE WHEN n.p + n.m = 0 THEN x.dx ELSE 100.0 * abs(n.p - n.m) / (n.p + n.m) END
    FROM dxr x JOIN di n ON n.ticker = x.ticker AND n.rn = x.rn + 1
),
adx_seed AS (SELECT ticker, avg(dx) AS a FROM dxr WHERE rn BETWEEN 14 AND 27 GROUP BY ticker HAVING count(*) = 14),
adxr_(ticker, rn, a) AS (
    SELECT ticker, 27, a FROM adx_seed
    UNION ALL
    SELECT s.ticker, s.rn + 1, s.a + (x.dx - s.a) / 14 FROM adxr_ s JOIN dxr x ON x.ticker = s.ticker AND x.rn = s.rn + 1
)
SELECT d.ticker, d.ts, x.dx, a.a AS adx,
       CASE WHEN d.rn >= 40 THEN (a.a + lag(a.a, 13) OVER (PARTITION BY d.ticker ORDER BY d.ts)) / 2 END AS adxr
FROM d LEFT JOIN dxr x ON x.ticker = d.ticker AND x.rn = d.rn LEFT JOIN adxr_ a ON a.ticker = d.ticker AND a.rn = d.rn
