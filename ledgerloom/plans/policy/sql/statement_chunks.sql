-- uses: statement_clean_text
SELECT doc_id, ((word_no - 1) // 400 + 1)::INT AS chunk_no, count(*)::INT AS n_words,
       string_agg(word, ' ' ORDER BY word_no) AS chunk
FROM (
    SELECT doc_id, generate_subscripts(words, 1) AS word_no, unnest(words) AS word
    FROM (SELECT doc_id, string_split(cleaned_text, ' ') AS words FROM statement_clean_text)
)
GROUP BY ALL
HAVING length(chunk) > 50
