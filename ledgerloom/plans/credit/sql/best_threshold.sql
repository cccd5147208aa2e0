-- uses: threshold_cost_sweep
SELECT model, threshold_pct / 100 AS threshold, tp, fp, fn, precision, recall, saved AS net_savings,
       saved * 30000 / (tp + fp + fn + tn) AS book_savings
FROM (SELECT *, (67500 * tp - 600 * (tp + fp))::DOUBLE AS saved FROM threshold_cost_sweep)
QUALIFY row_number() OVER (PARTITION BY model ORDER BY saved DESC, threshold_pct) = 1
