WITH {landed_bars}, {split}
SELECT ticker, ts, date, split FROM split
