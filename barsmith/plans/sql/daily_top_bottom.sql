WITH {landed_bars}, {scores},
rows AS (
    SELECT CAST(c.ts AS DATE) AS date, c.ticker, c.ts, c.close, s.score
    FROM current_scores s JOIN canonical c ON s.ticker = c.ticker AND s.ts = c.ts
    WHERE s.predictor = 'boost_prob' AND s.score IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY score DESC, ticker, ts) AS r,
              row_number() OVER (PARTITION BY date ORDER BY score ASC, ticker, ts) AS rr
    FROM rows
)
SELECT date, 'top' AS side, CAST(r AS INTEGER) AS position, ticker, ts, close, score FROM ranked WHERE r <= 3
UNION ALL
SELECT date, 'bottom' AS side, CAST(rr AS INTEGER) AS position, ticker, ts, close, score FROM ranked WHERE rr <= 3
