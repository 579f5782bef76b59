index_landed AS (
    SELECT symbol, timezone('UTC', ts) AS ts,
           CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan' THEN NULL ELSE open END AS open,
           CASE WHEN lower(CAST(high AS VARCHAR)) LIKE '%nan' THEN NULL ELSE high END AS high,
           CASE WHEN lower(CAST(low AS VARCHAR)) LIKE '%nan' THEN NULL ELSE low END AS low,
           CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan' THEN NULL ELSE close END AS close,
           row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, batch_id DESC) AS pick
    FROM index_bars
    WHERE batch_id IN (SELECT batch_id FROM fetch_runs WHERE status = 'ok')
),
index_canonical AS (
    SELECT symbol, ts, close FROM index_landed
    WHERE pick = 1 AND open > 0 AND high > 0 AND low > 0 AND close > 0
      AND low <= least(open, close) AND greatest(open, close) <= high
),
grown AS (
    SELECT symbol,
           CASE WHEN date_trunc('hour', ts) = ts THEN ts ELSE date_trunc('hour', ts) + INTERVAL 1 HOUR END AS hour,
           close / nullif(lag(close, 1) OVER w, 0) AS g1, close / nullif(lag(close, 4) OVER w, 0) AS g4,
           close / nullif(lag(close, 7) OVER w, 0) AS g7, close / nullif(lag(close, 10) OVER w, 0) AS g10,
           close / nullif(lag(close, 15) OVER w, 0) AS g15
    FROM index_canonical WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
index_panel AS (
    SELECT s.hour AS ts,
       x0.g1 AS growth_eq_us_500_1h,
       x0.g4 AS growth_eq_us_500_4h,
       x0.g7 AS growth_eq_us_500_7h,
       x0.g10 AS growth_eq_us_500_10h,
       x0.g15 AS growth_eq_us_500_15h,
       x1.g1 AS growth_eq_de_40_1h,
       x1.g4 AS growth_eq_de_40_4h,
       x1.g7 AS growth_eq_de_40_7h,
       x1.g10 AS growth_eq_de_40_10h,
       x1.g15 AS growth_eq_de_40_15h,
       x2.g1 AS growth_eq_us_30_1h,
       x2.g4 AS growth_eq_us_30_4h,
       x2.g7 AS growth_eq_us_30_7h,
       x2.g10 AS growth_eq_us_30_10h,
       x2.g15 AS growth_eq_us_30_15h,
       x3.g1 AS growth_vol_us_1h,
       x3.g4 AS growth_vol_us_4h,
       x3.g7 AS growth_vol_us_7h,
       x3.g10 AS growth_vol_us_10h,
       x3.g15 AS growth_vol_us_15h,
       x4.g1 AS growth_met_gold_1h,
       x4.g4 AS growth_met_gold_4h,
       x4.g7 AS growth_met_gold_7h,
       x4.g10 AS growth_met_gold_10h,
       x4.g15 AS growth_met_gold_15h,
       x5.g1 AS growth_oil_wti_1h,
       x5.g4 AS growth_oil_wti_4h,
       x5.g7 AS growth_oil_wti_7h,
       x5.g10 AS growth_oil_wti_10h,
       x5.g15 AS growth_oil_wti_15h,
       x6.g1 AS growth_oil_brent_1h,
       x6.g4 AS growth_oil_brent_4h,
       x6.g7 AS growth_oil_brent_7h,
       x6.g10 AS growth_oil_brent_10h,
       x6.g15 AS growth_oil_brent_15h,
       x7.g1 AS growth_cry_btc_1h,
       x7.g4 AS growth_cry_btc_4h,
       x7.g7 AS growth_cry_btc_7h,
       x7.g10 AS growth_cry_btc_10h,
       x7.g15 AS growth_cry_btc_15h
FROM (SELECT DISTINCT hour FROM grown WHERE symbol = 'EQ_US_500') s
LEFT JOIN grown x0 ON x0.symbol = 'EQ_US_500' AND x0.hour = s.hour
LEFT JOIN grown x1 ON x1.symbol = 'EQ_DE_40' AND x1.hour = s.hour
LEFT JOIN grown x2 ON x2.symbol = 'EQ_US_30' AND x2.hour = s.hour
LEFT JOIN grown x3 ON x3.symbol = 'VOL_US' AND x3.hour = s.hour
LEFT JOIN grown x4 ON x4.symbol = 'MET_GOLD' AND x4.hour = s.hour
LEFT JOIN grown x5 ON x5.symbol = 'OIL_WTI' AND x5.hour = s.hour
LEFT JOIN grown x6 ON x6.symbol = 'OIL_BRENT' AND x6.hour = s.hour
LEFT JOIN grown x7 ON x7.symbol = 'CRY_BTC' AND x7.hour = s.hour
)
