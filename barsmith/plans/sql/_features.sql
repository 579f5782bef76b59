features AS (
    SELECT ticker, ts, open, high, low, close, volume,
           CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
           CAST(isodow(ts) - 1 AS INTEGER) AS weekday, CAST(ts AS DATE) AS date,
           close / nullif(lag(close, 1) OVER w, 0) AS growth_1h,
           close / nullif(lag(close, 4) OVER w, 0) AS growth_4h,
           close / nullif(lag(close, 7) OVER w, 0) AS growth_7h,
           close / nullif(lag(close, 10) OVER w, 0) AS growth_10h,
           close / nullif(lag(close, 15) OVER w, 0) AS growth_15h,
           lead(close, 1) OVER w / nullif(close, 0) AS growth_future_1h,
           CASE WHEN count(close) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10
                THEN CAST(sum(CAST(close AS DECIMAL(28, 12))) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS DOUBLE) / 10 END AS sma10,
           CASE WHEN count(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
                THEN CAST(sum(CAST(close AS DECIMAL(28, 12))) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS DOUBLE) / 20 END AS sma20,
           (high - low) / nullif(close, 0) AS high_minus_low_relative
    FROM canonical
    WINDOW w AS (PARTITION BY ticker ORDER BY ts)
),
base_features AS (
    SELECT ticker, ts, open, high, low, close, volume, year, month, weekday, date,
           growth_1h, growth_4h, growth_7h, growth_10h, growth_15h, growth_future_1h, sma10, sma20,
           CAST(coalesce(sma10 > sma20, false) AS INTEGER) AS growing_moving_average,
           high_minus_low_relative,
           CASE WHEN count(growth_1h) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30
                THEN stddev_samp(growth_1h) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) * sqrt(6048) END AS volatility,
           CAST(coalesce(growth_future_1h > 1, false) AS INTEGER) AS is_positive_growth_1h_future
    FROM features
)
