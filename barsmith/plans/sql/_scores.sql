current_scores AS (
    SELECT DISTINCT ticker, timezone('UTC', ts) AS ts, predictor,
           CASE WHEN lower(CAST(score AS VARCHAR)) LIKE '%nan' THEN NULL ELSE score END AS score, timezone('UTC', scored_at) AS scored_at
    FROM signal_scores
    QUALIFY scored_at = max(scored_at) OVER (PARTITION BY ticker, ts, predictor)
)
