WITH obs AS (
    SELECT DISTINCT series_id, obs_date, value, published_on FROM macro_obs
    WHERE value IS NOT NULL AND lower(CAST(value AS VARCHAR)) NOT LIKE '%nan'
),
calendar AS (SELECT DISTINCT obs_date AS date FROM macro_obs WHERE series_id = 'YLD_1Y'),
series AS (SELECT DISTINCT series_id FROM obs),
known AS (
    SELECT c.date, o.series_id, o.obs_date, o.value, o.published_on
    FROM calendar c JOIN obs o ON o.published_on <= c.date AND o.obs_date <= c.date
)
SELECT date, series_id, obs_date, value, published_on FROM known
QUALIFY row_number() OVER (PARTITION BY date, series_id ORDER BY obs_date DESC, published_on DESC) = 1
