WITH {landed_bars}, {candles},
engulf AS (
    SELECT *,
           coalesce((c = 1 AND c1 = -1 AND close > open1 AND open < close1) OR (c = -1 AND c1 = 1 AND open > close1 AND close < open1), false) AS e0
    FROM lagged
),
withprev AS (SELECT *, lag(e0) OVER (PARTITION BY ticker ORDER BY ts) AS e1 FROM engulf)
SELECT ticker, ts,
       CAST(CASE WHEN rn >= 2 AND e0 THEN 100 * c ELSE 0 END AS INTEGER) AS cdlengulfing,
       CAST(CASE WHEN rn >= 3 AND coalesce(e1 AND ((c1 = 1 AND close > close1) OR (c1 = -1 AND close < close1)), false)
                 THEN 100 * c1 ELSE 0 END AS INTEGER) AS cdl3outside
FROM withprev
