-- uses: statement_clean_text
SELECT doc_id,
       regexp_matches(cleaned_text, '(raise|increase|hike).{0,30}(rate|federal funds)', 'i')::INT
           AS mentions_rate_increase,
       regexp_matches(cleaned_text, '(cut|lower|reduce|decrease).{0,30}(rate|federal funds)', 'i')::INT
           AS mentions_rate_cut,
       regexp_matches(cleaned_text, '(maintain|hold|keep).{0,30}(rate|federal funds|target)', 'i')::INT
           AS mentions_hold,
       regexp_matches(cleaned_text, 'asset purchase|quantitative eas|purchase program', 'i')::INT AS mentions_qe,
       regexp_matches(cleaned_text, 'balance sheet.{0,20}reduc|quantitative tight|runoff', 'i')::INT AS mentions_qt
FROM statement_clean_text
