-- uses: event_window_returns, statement_signals
WITH changes AS (
    SELECT doc_id, market, stmt_date, net_hawk_score,
           lag(net_hawk_score) OVER (PARTITION BY market ORDER BY stmt_date, doc_id) AS previous_score,
           net_hawk_score - previous_score AS score_change
    FROM statement_signals
    WHERE doc_id IN (SELECT doc_id FROM event_window_returns)
)
SELECT *, CASE WHEN score_change > sigma THEN 'Hawkish Surprise' WHEN score_change < -sigma THEN 'Dovish Surprise'
               ELSE 'No Change' END AS surprise_type
FROM (SELECT *, stddev_samp(score_change) OVER (PARTITION BY market) AS sigma FROM changes)
