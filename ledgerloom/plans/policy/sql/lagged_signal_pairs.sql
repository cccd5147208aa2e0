-- The previous statement's score beside this statement's return.
-- uses: event_window_returns, statement_surprises
SELECT market, ticker, 'previous_score' AS signal, 'day0_ret' AS horizon, previous_score AS x, day0_ret AS y
FROM event_window_returns JOIN statement_surprises USING (doc_id, market)
