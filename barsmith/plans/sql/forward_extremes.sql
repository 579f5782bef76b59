WITH {landed_bars},
fx AS (
    SELECT ticker, ts, close,
           CASE WHEN count(high) OVER (w ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING) = 30
                THEN max(high) OVER (w ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING) END AS max_high_next_30,
           CASE WHEN count(low) OVER (w ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING) = 30
                THEN min(low) OVER (w ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING) END AS min_low_next_30,
           lead(low) OVER w AS next_low
    FROM canonical WINDOW w AS (PARTITION BY ticker ORDER BY ts)
)
SELECT ticker, ts, max_high_next_30, min_low_next_30, next_low,
       max_high_next_30 / nullif(close, 0) AS max_ratio, min_low_next_30 / nullif(close, 0) AS min_ratio,
       next_low / nullif(close, 0) AS next_low_ratio
FROM fx
