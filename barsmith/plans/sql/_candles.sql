measures AS (
    SELECT ticker, ts, open, high, low, close,
           abs(close - open) AS b, high - low AS r,
           high - greatest(open, close) AS us, least(open, close) - low AS ls,
           CASE WHEN close >= open THEN 1 ELSE -1 END AS c,
           greatest(open, close) AS top, least(open, close) AS bot,
           row_number() OVER (PARTITION BY ticker ORDER BY ts) - 1 AS rn
    FROM canonical
),
candles AS (
    SELECT *,
           CASE WHEN count(b) OVER w10 = 10 THEN avg(b) OVER w10 END AS avg_b,
           CASE WHEN count(r) OVER w10 = 10 THEN 0.1 * avg(r) OVER w10 END AS vs,
           CASE WHEN count(r) OVER w10 = 10 THEN avg(us + ls) OVER w10 / 2 END AS ss,
           CASE WHEN count(r) OVER w5 = 5 THEN 0.2 * avg(r) OVER w5 END AS near
    FROM measures
    WINDOW w10 AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
           w5 AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
lagged AS (
    SELECT *, lag(low) OVER w AS low1, lag(high) OVER w AS high1, lag(top) OVER w AS top1, lag(bot) OVER w AS bot1,
           lag(near) OVER w AS near1, lag(open) OVER w AS open1, lag(close) OVER w AS close1, lag(c) OVER w AS c1,
           lag(open, 2) OVER w AS open2, lag(close, 2) OVER w AS close2, lag(c, 2) OVER w AS c2
    FROM candles WINDOW w AS (PARTITION BY ticker ORDER BY ts)
)
