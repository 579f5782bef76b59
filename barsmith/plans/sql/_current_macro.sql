current_macro AS (
    SELECT DISTINCT series_id, obs_date, CASE WHEN lower(CAST(value AS VARCHAR)) LIKE '%nan' THEN NULL ELSE value END AS value, published_on
    FROM macro_obs
    QUALIFY published_on = max(published_on) OVER (PARTITION BY series_id, obs_date)
),
macro_changes AS (
    SELECT series_id, obs_date, value,
           value / nullif(lag(value, CASE WHEN series_id = 'GDP_POTENTIAL' THEN 4 ELSE 12 END) OVER w, 0) - 1 AS long_change,
           value / nullif(lag(value, 1) OVER w, 0) - 1 AS short_change
    FROM current_macro WINDOW w AS (PARTITION BY series_id ORDER BY obs_date)
)
