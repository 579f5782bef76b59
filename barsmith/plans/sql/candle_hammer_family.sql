WITH {landed_bars}, {candles}
SELECT ticker, ts,
       CAST(CASE WHEN rn >= 11 AND coalesce(b < avg_b AND ls > b AND us < vs AND bot <= low1 + near1, false) THEN 100 ELSE 0 END AS INTEGER) AS cdlhammer,
       CAST(CASE WHEN rn >= 11 AND coalesce(b < avg_b AND ls > b AND us < vs AND bot >= high1 - near1, false) THEN -100 ELSE 0 END AS INTEGER) AS cdlhangingman,
       CAST(CASE WHEN rn >= 11 AND coalesce(b < avg_b AND us > b AND ls < vs AND top < bot1, false) THEN 100 ELSE 0 END AS INTEGER) AS cdlinvertedhammer,
       CAST(CASE WHEN rn >= 11 AND coalesce(b < avg_b AND us > b AND ls < vs AND bot > top1, false) THEN -100 ELSE 0 END AS INTEGER) AS cdlshootingstar
FROM lagged
