WITH bars AS (
    SELECT 'bar_delivery' AS "check", concat_ws('|', CAST(batch_id AS VARCHAR), ticker, strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S')) AS key_text,
           count(*) AS rows, count(DISTINCT (open, high, low, close, volume, dividends, stock_splits, fetched_at)) AS distinct_rows
    FROM fx_bars GROUP BY batch_id, ticker, ts
),
ticks AS (
    SELECT 'tick', CAST(tick_id AS VARCHAR), count(*), count(DISTINCT (ticker, venue, ts, bid, ask, size, received_at))
    FROM fx_ticks GROUP BY tick_id
),
macro AS (
    SELECT 'macro_vintage', concat_ws('|', series_id, CAST(obs_date AS VARCHAR), CAST(published_on AS VARCHAR)), count(*), count(DISTINCT value)
    FROM macro_obs GROUP BY series_id, obs_date, published_on
),
scores AS (
    SELECT 'score_version', concat_ws('|', ticker, strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S'), predictor,
                                      strftime(timezone('UTC', scored_at), '%Y-%m-%d %H:%M:%S.%f')),
           count(*), count(DISTINCT score)
    FROM signal_scores GROUP BY ticker, ts, predictor, scored_at
),
params AS (
    SELECT 'param', CAST(param_id AS VARCHAR), count(*),
           count(DISTINCT (predictor, initial_capital, threshold, fees, top_k, stop_loss, take_profit, lower_entry))
    FROM strategy_params GROUP BY param_id
),
instr AS (
    SELECT 'instrument', ticker, count(*), count(DISTINCT (base_ccy, quote_ccy, price_decimals, listed, added_on, note))
    FROM instruments GROUP BY ticker
)
SELECT * FROM (
    SELECT * FROM bars UNION ALL SELECT * FROM ticks UNION ALL SELECT * FROM macro
    UNION ALL SELECT * FROM scores UNION ALL SELECT * FROM params UNION ALL SELECT * FROM instr
) WHERE distinct_rows > 1
