WITH {landed_bars}, {features},
long AS (
    SELECT 'growth_1h' AS column_name, growth_1h AS v FROM base_features
    UNION ALL SELECT 'growth_future_1h', growth_future_1h FROM base_features
    UNION ALL SELECT 'sma10', sma10 FROM base_features
    UNION ALL SELECT 'high_minus_low_relative', high_minus_low_relative FROM base_features
    UNION ALL SELECT 'volatility', volatility FROM base_features
)
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY column_name
