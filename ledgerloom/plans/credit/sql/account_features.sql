-- uses: accounts_clean
WITH months AS (
    SELECT id, credit_limit, age,
           [pay_sep, pay_aug, pay_jul, pay_jun, pay_may, pay_apr] AS status,
           [bill_sep, bill_aug, bill_jul, bill_jun, bill_may, bill_apr] AS billed,
           [paid_sep, paid_aug, paid_jul, paid_jun, paid_may, paid_apr] AS paid
    FROM accounts_clean
), ratios AS (
    SELECT *,
           list_transform(list_transform(billed, lambda bill: bill / nullif(credit_limit, 0)),
                          lambda x: CASE WHEN x < 0 THEN 0 WHEN x > 2 THEN 2 ELSE x END) AS used,
           list_transform(range(1, 7),
                          lambda m: least(greatest(coalesce(paid[m] / nullif(billed[m], 0), 0), 0), 2)) AS repaid
    FROM months
)
SELECT id,
       len(list_filter(status, lambda x: x > 0))::INT AS n_late_payments, list_max(status) AS max_delay,
       list_avg(status) AS avg_delay, if(status[1] <= 0, 1, 0) AS paid_duly_last, status[1] - status[6] AS delay_trend,
       used[1] AS util_sep, used[2] AS util_aug, used[3] AS util_jul,
       used[4] AS util_jun, used[5] AS util_may, used[6] AS util_apr,
       list_avg(used) AS avg_utilisation, list_max(used) AS max_utilisation,
       repaid[1] AS pay_ratio_sep, repaid[2] AS pay_ratio_aug, repaid[3] AS pay_ratio_jul,
       repaid[4] AS pay_ratio_jun, repaid[5] AS pay_ratio_may, repaid[6] AS pay_ratio_apr,
       list_avg(repaid) AS avg_pay_ratio,
       list_avg(billed) AS avg_bill_amt, list_avg(paid) AS avg_paid_amt,
       coalesce(list_sum(paid), 0) AS total_paid, coalesce(list_sum(billed), 0) AS total_billed,
       billed[1] - billed[6] AS bill_trend, ln(if(credit_limit > -1, 1 + credit_limit, NULL)) AS log_credit_limit,
       if(age BETWEEN 1 AND 25, 1, 0) AS age_to_25, if(age BETWEEN 26 AND 35, 1, 0) AS age_25_35,
       if(age BETWEEN 36 AND 50, 1, 0) AS age_35_50, if(age BETWEEN 51 AND 200, 1, 0) AS age_over_50
FROM ratios
