-- Each statement's signals beside its own returns.
-- uses: event_window_returns, statement_signals, statement_sentiment
SELECT market, ticker, signal, horizon, x, y
FROM (
    SELECT doc_id,
           unnest(['net_hawk_score', 'hawk_norm', 'dove_norm', 'uncertainty_count', 'sentiment_mean']) AS signal,
           unnest([net_hawk_score, hawk_norm, dove_norm, uncertainty_count, sentiment_mean]) AS x
    FROM statement_signals JOIN statement_sentiment USING (doc_id)
)
JOIN (
    SELECT doc_id, market, ticker,
           unnest(['day0_ret', 'fwd_ret', 'pre_ret']) AS horizon, unnest([day0_ret, fwd_ret, pre_ret]) AS y
    FROM event_window_returns
) USING (doc_id)
