WITH {landed_bars},
dated AS (
    SELECT *, CAST(ts AS DATE) AS date,
           row_number() OVER (PARTITION BY ticker, CAST(ts AS DATE) ORDER BY ts) AS pos,
           count(*) OVER (PARTITION BY ticker, CAST(ts AS DATE)) AS bars
    FROM canonical
)
SELECT ticker, date, ts AS first_ts, open, high, low, close, volume, bars FROM dated WHERE pos = 1
