WITH {landed_bars}, {split}, {scores},
rows AS (
    SELECT s.predictor, s.score FROM current_scores s JOIN split t ON s.ticker = t.ticker AND s.ts = t.ts
    WHERE t.split = 'test' AND s.score IS NOT NULL
),
ranges AS (SELECT predictor, min(score) AS lo, max(score) AS hi, (max(score) - min(score)) / 10 AS w FROM rows GROUP BY predictor),
binned AS (
    SELECT r.predictor, CASE WHEN g.hi = g.lo THEN 1 ELSE least(CAST(floor((r.score - g.lo) / g.w) AS INTEGER) + 1, 10) END AS bin
    FROM rows r JOIN ranges g USING (predictor)
),
counts AS (SELECT predictor, bin, count(*) AS rows FROM binned GROUP BY predictor, bin)
SELECT g.predictor, CAST(b.bin AS INTEGER) AS bin, g.lo + (b.bin - 1) * g.w AS lower, g.lo + b.bin * g.w AS upper,
       coalesce(c.rows, 0) AS rows
FROM ranges g CROSS JOIN range(1, 11) b(bin) LEFT JOIN counts c ON c.predictor = g.predictor AND c.bin = b.bin
