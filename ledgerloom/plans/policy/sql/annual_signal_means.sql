-- uses: statement_signals, statement_sentiment
SELECT market, stmt_year, count(*) AS n_statements, avg(net_hawk_score) AS mean_net_hawk_score,
       avg(sentiment_mean) AS mean_sentiment, avg(uncertainty_count) AS mean_uncertainty_count
FROM statement_signals JOIN statement_sentiment USING (doc_id)
WHERE stmt_year IS NOT NULL
GROUP BY ALL
