bounds AS (
    SELECT min(CAST(ts AS DATE)) AS lo, max(CAST(ts AS DATE)) AS hi FROM canonical
),
split AS (
    SELECT c.ticker, c.ts, CAST(c.ts AS DATE) AS date,
           CASE WHEN 100 * (CAST(c.ts AS DATE) - b.lo) <= 70 * (b.hi - b.lo) THEN 'train'
                WHEN 100 * (CAST(c.ts AS DATE) - b.lo) <= 85 * (b.hi - b.lo) THEN 'validation'
                ELSE 'test' END AS split
    FROM canonical c, bounds b
)
