WITH landed AS (
    SELECT symbol, timezone('UTC', ts) AS ts,
           CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan' THEN NULL ELSE open END AS open,
           CASE WHEN lower(CAST(high AS VARCHAR)) LIKE '%nan' THEN NULL ELSE high END AS high,
           CASE WHEN lower(CAST(low AS VARCHAR)) LIKE '%nan' THEN NULL ELSE low END AS low,
           CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan' THEN NULL ELSE close END AS close,
           row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, batch_id DESC) AS pick
    FROM index_bars
    WHERE batch_id IN (SELECT batch_id FROM fetch_runs WHERE status = 'ok')
),
bars AS (
    SELECT symbol, ts, CASE WHEN date_trunc('hour', ts) = ts THEN ts ELSE date_trunc('hour', ts) + INTERVAL 1 HOUR END AS aligned_ts
    FROM landed
    WHERE pick = 1 AND open > 0 AND high > 0 AND low > 0 AND close > 0
      AND low <= least(open, close) AND greatest(open, close) <= high
)
SELECT b.symbol, b.ts, b.aligned_ts,
       b.aligned_ts IN (SELECT aligned_ts FROM bars WHERE symbol = 'EQ_US_500') AS spine_present,
       CAST(floor(epoch(b.aligned_ts - b.ts) / 60) AS INTEGER) AS shift_minutes
FROM bars b
