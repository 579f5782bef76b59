joined AS (
    SELECT d.obs_date AS date, d.value AS yld_1y, y5.value AS yld_5y, y10.value AS yld_10y,
           pr.value AS policy_rate, g.long_change AS gdp_pot_yoy, g.short_change AS gdp_pot_qoq,
           cpi.long_change AS cpi_core_yoy, cpi.short_change AS cpi_core_mom,
           tb.long_change AS trade_balance_yoy, tb.short_change AS trade_balance_mom
    FROM macro_changes d
    LEFT JOIN macro_changes y5 ON y5.series_id = 'YLD_5Y' AND y5.obs_date = d.obs_date
    LEFT JOIN macro_changes y10 ON y10.series_id = 'YLD_10Y' AND y10.obs_date = d.obs_date
    LEFT JOIN macro_changes pr ON pr.series_id = 'POLICY_RATE' AND pr.obs_date = date_trunc('month', d.obs_date)
    LEFT JOIN macro_changes cpi ON cpi.series_id = 'CPI_CORE' AND cpi.obs_date = date_trunc('month', d.obs_date)
    LEFT JOIN macro_changes tb ON tb.series_id = 'TRADE_BALANCE' AND tb.obs_date = date_trunc('month', d.obs_date)
    LEFT JOIN macro_changes g ON g.series_id = 'GDP_POTENTIAL' AND g.obs_date = date_trunc('quarter', d.obs_date)
    WHERE d.series_id = 'YLD_1Y'
),
macro_panel AS (
    SELECT date,
       last_value(yld_1y IGNORE NULLS) OVER w AS yld_1y,
       last_value(yld_5y IGNORE NULLS) OVER w AS yld_5y,
       last_value(yld_10y IGNORE NULLS) OVER w AS yld_10y,
       last_value(policy_rate IGNORE NULLS) OVER w AS policy_rate,
       gdp_pot_yoy, gdp_pot_qoq,
       last_value(cpi_core_yoy IGNORE NULLS) OVER w AS cpi_core_yoy,
       last_value(cpi_core_mom IGNORE NULLS) OVER w AS cpi_core_mom,
       trade_balance_yoy, trade_balance_mom
FROM joined
WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
