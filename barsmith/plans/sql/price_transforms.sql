WITH {landed_bars}
SELECT ticker, ts,
       CASE WHEN high = low THEN 0.0 ELSE (close - open) / (high - low) END AS bop,
       (open + high + low + close) / 4 AS avgprice,
       (high + low) / 2 AS medprice,
       (high + low + close) / 3 AS typprice,
       (high + low + 2 * close) / 4 AS wclprice
FROM canonical
