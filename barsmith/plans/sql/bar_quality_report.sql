WITH {landed_bars},
rows AS (
    SELECT b.ticker, timezone('UTC', b.ts) AS ts, b.open, b.high, b.low, b.close, b.volume,
           coalesce(r.status = 'ok', false) AS ok, b.ts < r.requested_from AS late
    FROM fx_bars b LEFT JOIN fetch_runs r ON b.batch_id = r.batch_id
),
per_ticker AS (
    SELECT ticker, count(*) AS rows, count_if(NOT ok) AS failed_batch_rows, count_if(ok) AS ok_rows,
           count_if(ok AND late) AS late_rows
    FROM rows GROUP BY ticker
),
per_key AS (
    SELECT ticker, ts, count(DISTINCT (coalesce(CAST(open AS VARCHAR), 'null'), coalesce(CAST(high AS VARCHAR), 'null'),
                                      coalesce(CAST(low AS VARCHAR), 'null'), coalesce(CAST(close AS VARCHAR), 'null'),
                                      coalesce(CAST(volume AS VARCHAR), 'null'))) AS versions
    FROM rows WHERE ok GROUP BY ticker, ts
),
keys AS (SELECT ticker, count(*) AS distinct_ts, count_if(versions > 1) AS conflicting_keys FROM per_key GROUP BY ticker),
invalid AS (SELECT ticker, count(*) AS invalid_bars FROM kept_bars WHERE NOT valid GROUP BY ticker),
span AS (SELECT ticker, min(ts) AS first_ts, max(ts) AS last_ts FROM canonical GROUP BY ticker),
hours AS (
    SELECT s.ticker, count(*) AS missing_hours
    FROM span s, generate_series(s.first_ts, s.last_ts, INTERVAL 1 HOUR) g(h)
    WHERE isodow(g.h) <= 5 AND NOT EXISTS (SELECT 1 FROM canonical c WHERE c.ticker = s.ticker AND c.ts = g.h)
    GROUP BY s.ticker
)
SELECT p.ticker, p.rows, p.failed_batch_rows, p.ok_rows - coalesce(k.distinct_ts, 0) AS duplicate_rows,
       coalesce(k.conflicting_keys, 0) AS conflicting_keys, p.late_rows,
       coalesce(i.invalid_bars, 0) AS invalid_bars, coalesce(h.missing_hours, 0) AS missing_hours
FROM per_ticker p LEFT JOIN keys k USING (ticker) LEFT JOIN invalid i USING (ticker) LEFT JOIN hours h USING (ticker)
