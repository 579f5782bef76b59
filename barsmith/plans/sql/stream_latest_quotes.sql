WITH {usable_ticks}
SELECT ticker, ts, bid, ask, mid, ask - bid AS spread, tick_id FROM usable
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, tick_id DESC) = 1
