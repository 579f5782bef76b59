WITH {scores}
SELECT ticker, ts, predictor, score, CASE WHEN score IS NULL THEN NULL ELSE CAST(score >= 0.58 AS INTEGER) END AS signal
FROM current_scores
