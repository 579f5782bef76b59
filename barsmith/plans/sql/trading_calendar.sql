WITH {landed_bars},
days AS (
    SELECT CAST(ts AS DATE) AS date, count(DISTINCT ticker) AS tickers, count(*) AS bars, min(ts) AS first_ts, max(ts) AS last_ts
    FROM canonical GROUP BY CAST(ts AS DATE)
)
SELECT date, CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS day_index,
       tickers, bars, first_ts, last_ts
FROM days
