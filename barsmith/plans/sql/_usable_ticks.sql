ticks AS (
    SELECT DISTINCT tick_id, upper(trim(ticker)) AS ticker, timezone('UTC', ts) AS ts, timezone('UTC', received_at) AS received_at,
           CASE WHEN lower(CAST(bid AS VARCHAR)) LIKE '%nan' THEN NULL ELSE bid END AS bid,
           CASE WHEN lower(CAST(ask AS VARCHAR)) LIKE '%nan' THEN NULL ELSE ask END AS ask,
           CASE WHEN lower(CAST(size AS VARCHAR)) LIKE '%nan' THEN NULL ELSE size END AS size
    FROM fx_ticks
),
usable AS (
    SELECT *, (bid + ask) / 2 AS mid, date_trunc('hour', ts) AS hour FROM ticks
    WHERE bid IS NOT NULL AND ask IS NOT NULL AND bid > 0 AND bid <= ask
      AND ticker IN (SELECT ticker FROM instruments WHERE listed)
)
