WITH {landed_bars}, {candles}
SELECT ticker, ts,
       CAST(CASE WHEN rn >= 10 AND coalesce(b <= vs, false) THEN 100 ELSE 0 END AS INTEGER) AS cdldoji,
       CAST(CASE WHEN rn >= 10 AND coalesce(b <= vs AND us < vs AND ls > vs, false) THEN 100 ELSE 0 END AS INTEGER) AS cdldragonflydoji,
       CAST(CASE WHEN rn >= 10 AND coalesce(b <= vs AND ls < vs AND us > vs, false) THEN 100 ELSE 0 END AS INTEGER) AS cdlgravestonedoji,
       CAST(CASE WHEN rn >= 10 AND coalesce(b <= vs AND (ls > b OR us > b), false) THEN 100 ELSE 0 END AS INTEGER) AS cdllongleggeddoji,
       CAST(CASE WHEN rn >= 10 AND coalesce(b <= vs AND us < vs AND ls > 2 * b, false) THEN 100 ELSE 0 END AS INTEGER) AS cdltakuru
FROM lagged
