WITH {landed_bars}, {split}, {scores},
daily AS (
    SELECT s.predictor, t.date, count(*) AS buys
    FROM current_scores s JOIN split t ON s.ticker = t.ticker AND s.ts = t.ts
    WHERE t.split = 'test' AND s.score >= 0.58
    GROUP BY s.predictor, t.date
)
SELECT predictor, count(*) AS active_dates, avg(buys) AS mean_per_date, quantile_cont(buys, 0.75) AS p75_per_date,
       max(buys) AS max_per_date
FROM daily GROUP BY predictor
