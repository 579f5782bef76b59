WITH RECURSIVE {landed_bars},
d AS (
    SELECT ticker, ts, row_number() OVER (PARTITION BY ticker ORDER BY ts) - 1 AS rn,
           sum(CASE WHEN high = low THEN 0.0 ELSE coalesce(volume, 0) * ((close - low) - (high - close)) / (high - low) END)
               OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ad
    FROM canonical
),
smooth(ticker, rn, e3, e10) AS (
    SELECT ticker, 0, ad, ad FROM d WHERE rn = 0
    UNION ALL
    SELECT s.ticker, s.rn + 1, s.e3 + 0.5 * (d.ad - s.e3), s.e10 + (2.0 / 11) * (d.ad - s.e10)
    FROM smooth s JOIN d ON d.ticker = s.ticker AND d.rn = s.rn + 1
)
SELECT d.ticker, d.ts, CASE WHEN d.rn >= 9 THEN s.e3 - s.e10 END AS adosc
FROM d LEFT JOIN smooth s ON s.ticker = d.ticker AND s.rn = d.rn
