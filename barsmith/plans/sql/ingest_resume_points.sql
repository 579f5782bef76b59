WITH {landed_bars},
runs AS (SELECT * FROM fetch_runs WHERE kind = 'pair'),
universe AS (SELECT ticker FROM instruments WHERE listed),
ok AS (SELECT target AS ticker, max(timezone('UTC', finished_at)) AS last_ok_fetch FROM runs WHERE status = 'ok' GROUP BY target),
last_bar AS (SELECT ticker, max(ts) AS last_bar_ts FROM canonical GROUP BY ticker)
SELECT u.ticker, o.last_ok_fetch, b.last_bar_ts,
       date_trunc('hour', b.last_bar_ts - INTERVAL 36 HOUR) AS resume_from,
       (SELECT count(*) FROM runs r WHERE r.target = u.ticker AND r.status IN ('error', 'empty')
          AND (o.last_ok_fetch IS NULL OR timezone('UTC', r.started_at) > o.last_ok_fetch)) AS failed_since_ok
FROM universe u LEFT JOIN ok o USING (ticker) LEFT JOIN last_bar b USING (ticker)
