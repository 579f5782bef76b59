WITH {landed_bars},
terms AS (
    SELECT ticker, ts,
           CASE WHEN high = low THEN 0.0 ELSE coalesce(volume, 0) * ((close - low) - (high - close)) / (high - low) END AS adt,
           CASE WHEN lag(close) OVER w IS NULL THEN coalesce(volume, 0)
                WHEN close > lag(close) OVER w THEN coalesce(volume, 0)
                WHEN close < lag(close) OVER w THEN -coalesce(volume, 0) ELSE 0.0 END AS obvt
    FROM canonical WINDOW w AS (PARTITION BY ticker ORDER BY ts)
)
SELECT ticker, ts,
       sum(adt) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ad,
       sum(obvt) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS obv
FROM terms
