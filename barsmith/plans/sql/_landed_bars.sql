landed_bars AS (
    SELECT batch_id, ticker, timezone('UTC', ts) AS ts,
           CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan' THEN NULL ELSE open END AS open,
           CASE WHEN lower(CAST(high AS VARCHAR)) LIKE '%nan' THEN NULL ELSE high END AS high,
           CASE WHEN lower(CAST(low AS VARCHAR)) LIKE '%nan' THEN NULL ELSE low END AS low,
           CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan' THEN NULL ELSE close END AS close,
           CASE WHEN lower(CAST(volume AS VARCHAR)) LIKE '%nan' THEN NULL ELSE volume END AS volume,
           fetched_at,
           row_number() OVER (PARTITION BY ticker, ts ORDER BY fetched_at DESC, batch_id DESC) AS pick
    FROM fx_bars
    WHERE batch_id IN (SELECT batch_id FROM fetch_runs WHERE status = 'ok')
      AND ticker IN (SELECT ticker FROM instruments WHERE listed)
),
kept_bars AS (
    SELECT *, (open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
               AND open > 0 AND high > 0 AND low > 0 AND close > 0
               AND low <= least(open, close) AND greatest(open, close) <= high) AS valid
    FROM landed_bars WHERE pick = 1
),
canonical AS (
    SELECT ticker, ts, open, high, low, close, volume FROM kept_bars WHERE valid
)
