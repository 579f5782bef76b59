WITH {landed_bars}, {candles}
SELECT ticker, ts,
       CAST(CASE WHEN rn >= 10 AND coalesce(b > avg_b AND us < vs AND ls < vs, false) THEN 100 * c ELSE 0 END AS INTEGER) AS cdlmarubozu,
       CAST(CASE WHEN rn >= 10 AND coalesce(b > avg_b AND ((c = 1 AND us < vs) OR (c = -1 AND ls < vs)), false) THEN 100 * c ELSE 0 END AS INTEGER) AS cdlclosingmarubozu,
       CAST(CASE WHEN rn >= 10 AND coalesce(b > avg_b AND ((c = 1 AND ls < vs) OR (c = -1 AND us < vs)), false) THEN 100 * c ELSE 0 END AS INTEGER) AS cdlbelthold
FROM lagged
