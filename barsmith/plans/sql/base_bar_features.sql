WITH {landed_bars}, {features}
SELECT * FROM base_features
