WITH {landed_bars}, {candles}
SELECT ticker, ts,
       CAST(CASE WHEN rn >= 10 AND coalesce(b > avg_b AND us < ss AND ls < ss, false) THEN 100 * c ELSE 0 END AS INTEGER) AS cdllongline,
       CAST(CASE WHEN rn >= 10 AND coalesce(b < avg_b AND us < ss AND ls < ss, false) THEN 100 * c ELSE 0 END AS INTEGER) AS cdlshortline,
       CAST(CASE WHEN rn >= 10 AND coalesce(b < avg_b AND us > b AND ls > b, false) THEN 100 * c ELSE 0 END AS INTEGER) AS cdlspinningtop,
       CAST(CASE WHEN rn >= 10 AND coalesce(b < avg_b AND us > 2 * b AND ls > 2 * b, false) THEN 100 * c ELSE 0 END AS INTEGER) AS cdlhighwave
FROM lagged
