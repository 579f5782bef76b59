SELECT DISTINCT series_id, obs_date, CASE WHEN lower(CAST(value AS VARCHAR)) LIKE '%nan' THEN NULL ELSE value END AS value, published_on
FROM macro_obs
QUALIFY published_on = max(published_on) OVER (PARTITION BY series_id, obs_date)
