-- uses: price_panel
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bar_date) AS day_no,
           count(*) OVER (PARTITION BY ticker) AS n_days
    FROM price_panel
), anchors AS (
    SELECT doc_id, market, stmt_date, min(day_no) AS day_no
    FROM statements JOIN (SELECT DISTINCT market, bar_date, day_no FROM numbered) USING (market)
    WHERE bar_date >= stmt_date
    GROUP BY ALL
)
SELECT doc_id, anchors.market, anchor.ticker, stmt_date, anchor.bar_date AS anchor_date,
       (anchor.close - eve.close) / eve.close * 100 AS day0_ret,
       (later.close - anchor.close) / anchor.close * 100 AS fwd_ret,
       (anchor.close - earlier.close) / earlier.close * 100 AS pre_ret
FROM anchors
JOIN numbered AS anchor ON anchor.market = anchors.market AND anchor.day_no = anchors.day_no
JOIN numbered AS eve ON eve.ticker = anchor.ticker AND eve.day_no = anchor.day_no - 1
JOIN numbered AS earlier ON earlier.ticker = anchor.ticker AND earlier.day_no = anchor.day_no - 3
JOIN numbered AS later ON later.ticker = anchor.ticker AND later.day_no = least(anchor.day_no + 3, anchor.n_days)
