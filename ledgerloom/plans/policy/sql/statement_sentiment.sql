-- uses: sentence_polarity
SELECT doc_id, count(*) AS n_sentences, sum(round(polarity * 1e4)) / (count(*) * 1e4) AS sentiment_mean,
       stddev_pop(polarity) AS sentiment_std, min(polarity) AS sentiment_min, max(polarity) AS sentiment_max,
       avg((polarity > 0.05)::INT) AS share_positive, avg((polarity < -0.05)::INT) AS share_negative
FROM sentence_polarity
GROUP BY doc_id
