WITH t AS (
    SELECT f.*, upper(trim(f.ticker)) AS clean,
           CASE WHEN lower(CAST(bid AS VARCHAR)) LIKE '%nan' THEN NULL ELSE bid END AS b,
           CASE WHEN lower(CAST(ask AS VARCHAR)) LIKE '%nan' THEN NULL ELSE ask END AS a
    FROM fx_ticks f
)
SELECT ticker AS raw_ticker, min(clean) AS normalised, count(*) AS ticks, count(*) - count(DISTINCT tick_id) AS repeats,
       count(DISTINCT tick_id) FILTER (WHERE b IS NULL OR a IS NULL) AS null_side,
       count(DISTINCT tick_id) FILTER (WHERE b > a) AS crossed,
       count(DISTINCT tick_id) FILTER (WHERE b = 0) AS zero_bid,
       count(DISTINCT tick_id) FILTER (WHERE epoch(received_at - ts) / 3600.0 > 2.0) AS late,
       count(DISTINCT tick_id) FILTER (WHERE NOT coalesce(clean IN (SELECT ticker FROM instruments WHERE listed), false)) AS unlisted
FROM t GROUP BY ticker
