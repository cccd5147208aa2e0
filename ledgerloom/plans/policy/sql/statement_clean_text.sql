SELECT doc_id,
       coalesce(text, '')
           .regexp_replace('For release at \p{Nd}+:\p{Nd}+ [ap]\.m\. E[SD]T', ' ', 'gi')
           .regexp_replace('For immediate release', ' ', 'gi')
           .regexp_replace('Implementation Note.*?(\n\n|\z)', ' \1', 'gis')
           .regexp_replace('Voting for this action:.*?(\n\n|\z)', ' \1', 'gis')
           .regexp_replace('Voting against.*?(\n\n|\z)', ' \1', 'gis')
           .regexp_replace('https?://[^\p{Z}\t-\r\x1c-\x1f\x85]+', ' ', 'gi')
           .regexp_replace('\*{3,}', ' ', 'g')
           .regexp_replace('\p{Nd}{4}/monetary\p{Nd}+[a-z]*\.htm', ' ', 'gi')
           .regexp_replace('[\p{Z}\t-\r\x1c-\x1f\x85]+', ' ', 'g')
           .regexp_replace('^ | $', '', 'g') AS cleaned_text
FROM statements
