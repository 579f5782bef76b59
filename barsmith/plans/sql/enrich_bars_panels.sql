WITH {landed_bars}, {features}, {current_macro}, {macro_panel}, {index_panel}
SELECT f.*, m.* EXCLUDE (date), i.* EXCLUDE (ts)
FROM base_features f
LEFT JOIN macro_panel m ON m.date = f.date
LEFT JOIN index_panel i ON i.ts = f.ts
