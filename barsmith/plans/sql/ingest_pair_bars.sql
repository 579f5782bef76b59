WITH {landed_bars}
SELECT ticker, ts, open, high, low, close, volume FROM canonical
