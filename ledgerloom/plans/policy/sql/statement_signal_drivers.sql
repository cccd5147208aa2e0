-- uses: statement_signals
WITH sentences AS (
    SELECT doc_id, word_count, stance, generate_subscripts(pieces, 1)::INT AS position, unnest(pieces) AS sentence
    FROM (SELECT *, string_split(regexp_replace(cleaned_text, '([.!?]) ', '\1' || chr(10), 'g'), chr(10)) AS pieces
          FROM statement_signals)
), hits AS (
    SELECT *, len(string_split(lower(sentence), lower(entry.term))) - 1 AS n
    FROM (SELECT *, unnest((SELECT list(policy_terms) FROM policy_terms WHERE term <> '')) AS entry FROM sentences)
), counts AS (
    SELECT doc_id, word_count, stance, position, sentence,
           sum(if(entry.category = 'hawkish', n, 0))::BIGINT AS hawk_count,
           sum(if(entry.category = 'dovish', n, 0))::BIGINT AS dove_count
    FROM hits GROUP BY ALL
)
SELECT doc_id, position, sentence, hawk_count, dove_count, 100 * (hawk_count - dove_count) / word_count AS contribution,
       (row_number() OVER (PARTITION BY doc_id ORDER BY abs(hawk_count - dove_count) DESC, position))::INT AS place, stance
FROM counts WHERE hawk_count + dove_count > 0
