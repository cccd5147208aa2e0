-- uses: moving_averages_and_bands, relative_strength
SELECT ticker, bar_date,
       CASE WHEN NOT above AND rsi < 40 THEN 'Markdown'
            WHEN above AND rsi > 70 THEN 'Distribution'
            WHEN above AND sma_50 > sma_200 AND rsi BETWEEN 50 AND 70 THEN 'Markup'
            WHEN NOT above AND rsi BETWEEN 30 AND 50 THEN 'Accumulation'
            ELSE 'Transition' END AS cycle_phase
FROM (SELECT *, coalesce(close > sma_200, false) AS above FROM moving_averages_and_bands)
JOIN relative_strength USING (ticker, bar_date)
