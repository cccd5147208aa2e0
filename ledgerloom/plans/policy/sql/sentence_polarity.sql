-- uses: statement_clean_text
WITH pieces AS (
    SELECT doc_id, cleaned_text,
           list_filter(string_split(regexp_replace(cleaned_text, '([.!?]) ', '\1' || chr(10), 'g'), chr(10)),
                       lambda piece: length(piece) > 20) AS kept
    FROM statement_clean_text
), sentences AS (
    SELECT doc_id, generate_subscripts(texts, 1)::INT AS sentence_no, unnest(texts) AS sentence
    FROM (SELECT doc_id, if(len(kept) = 0, [cleaned_text], kept) AS texts FROM pieces)
), tokens AS (
    SELECT doc_id, sentence_no, generate_subscripts(words, 1) AS token_no, unnest(words) AS token
    FROM (SELECT *, regexp_extract_all(lower(sentence), '\p{L}+') AS words FROM sentences)
), scores AS (
    SELECT doc_id, sentence_no,
           (valence + if(lag(token) OVER so_far IN ('very', 'highly', 'extremely'), sign(valence) * 0.293, 0))
           * if(bool_or(token IN ('not', 'no', 'never', 'without'))
                    OVER (so_far ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), -0.74, 1) AS score
    FROM tokens LEFT JOIN word_valence USING (token)
    WINDOW so_far AS (PARTITION BY doc_id, sentence_no ORDER BY token_no)
)
SELECT doc_id, sentence_no, sentence, coalesce(round(s / sqrt(s * s + 15), 4), 0) AS polarity
FROM sentences
LEFT JOIN (SELECT doc_id, sentence_no, sum(score) AS s FROM scores GROUP BY ALL) USING (doc_id, sentence_no)
