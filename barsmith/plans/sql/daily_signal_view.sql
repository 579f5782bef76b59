WITH {landed_bars}, {features}, {scores},
rows AS (
    SELECT f.date, f.ticker, f.ts, s.score
    FROM current_scores s JOIN base_features f ON f.ticker = s.ticker AND f.ts = s.ts
    WHERE s.predictor = 'boost_prob' AND s.score IS NOT NULL AND s.score >= 0.56 AND f.is_positive_growth_1h_future = 1
)
SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY score DESC, ticker, ts) AS INTEGER) AS position,
       ticker, ts, score AS probability, 1 AS growth_signal
FROM rows
