WITH {landed_bars}
SELECT ticker, count(*) AS bars, max(ts) AS last_ts FROM canonical
WHERE CAST(ts AS DATE) = (SELECT max(CAST(ts AS DATE)) FROM canonical)
GROUP BY ticker
