WITH {landed_bars}, {split}
SELECT split, count(*) AS rows, count(DISTINCT ticker) AS tickers, count(DISTINCT date) AS dates,
       min(date) AS first_date, max(date) AS last_date
FROM split GROUP BY split
