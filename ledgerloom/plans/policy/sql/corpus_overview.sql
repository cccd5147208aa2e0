-- uses: statement_signals
SELECT market, count(*) AS n_statements, count(*) FILTER (stance = 'Hawkish') AS n_hawkish,
       count(*) FILTER (stance = 'Neutral') AS n_neutral, count(*) FILTER (stance = 'Dovish') AS n_dovish,
       min(stmt_date) AS first_date, max(stmt_date) AS last_date, avg(word_count) AS mean_words,
       max(word_count) AS max_words,
       first(doc_id ORDER BY word_count DESC, stmt_date NULLS LAST, doc_id) AS longest_doc_id
FROM statement_signals
GROUP BY market
