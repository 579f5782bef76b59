WITH {landed_bars}, {features}, {split}, {scores},
rows AS (
    SELECT s.predictor, t.date, s.score >= 0.58 AS trade, f.growth_future_1h AS g
    FROM current_scores s JOIN split t ON s.ticker = t.ticker AND s.ts = t.ts
    JOIN base_features f ON f.ticker = s.ticker AND f.ts = s.ts
    WHERE t.split = 'test'
),
summary AS (
    SELECT predictor, count_if(coalesce(trade, false)) AS count_investments,
           coalesce(sum(CASE WHEN trade THEN 100 * (g - 1) END), 0) AS gross_rev,
           coalesce(sum(CASE WHEN trade THEN -0.2 END), 0) AS fees,
           coalesce(sum(CASE WHEN trade THEN 100 * (g - 1) - 0.2 END), 0) AS net_rev
    FROM rows GROUP BY predictor
),
daily AS (SELECT predictor, date, count(*) AS n FROM rows WHERE trade GROUP BY predictor, date),
per_day AS (SELECT predictor, avg(n) AS avg_investments_per_day, 3000 * quantile_cont(n, 0.75) AS capital FROM daily GROUP BY predictor),
span AS (SELECT max(date) - min(date) AS d FROM split WHERE split = 'test')
SELECT s.predictor AS prediction, s.count_investments, s.gross_rev, s.fees, s.net_rev,
       CASE WHEN s.gross_rev > 0 THEN -s.fees / s.gross_rev END AS fees_percentage,
       CASE WHEN s.count_investments > 0 THEN s.net_rev / s.count_investments END AS average_net_revenue,
       p.avg_investments_per_day, p.capital,
       (p.capital + s.net_rev) / nullif(p.capital, 0) AS growth_capital,
       CASE WHEN (p.capital + s.net_rev) / nullif(p.capital, 0) > 0
            THEN pow((p.capital + s.net_rev) / nullif(p.capital, 0), 365.25 / nullif((SELECT d FROM span), 0)) - 1 END AS cagr
FROM summary s LEFT JOIN per_day p USING (predictor)
