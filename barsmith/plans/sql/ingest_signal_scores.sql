WITH {scores}
SELECT ticker, ts, predictor, score, scored_at FROM current_scores
