WITH {landed_bars}, {split}, {scores}
SELECT s.predictor, count(*) AS rows, count_if(s.score >= 0.58) AS buys, count_if(s.score < 0.58) AS sells,
       count_if(s.score IS NULL) AS null_scores
FROM current_scores s JOIN split t ON s.ticker = t.ticker AND s.ts = t.ts
WHERE t.split = 'test'
GROUP BY s.predictor
