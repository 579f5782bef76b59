WITH {usable_ticks}
SELECT ticker, hour AS ts,
       arg_min(mid, (ts, tick_id)) AS open, max(mid) AS high, min(mid) AS low, arg_max(mid, (ts, tick_id)) AS close,
       sum(coalesce(size, 0)) AS volume, count(*) AS tick_count
FROM usable
WHERE NOT (received_at - ts > INTERVAL 2 HOUR)
GROUP BY ticker, hour
