SELECT min(id) AS id,
       if(isfinite(limit_bal), limit_bal, NULL) AS credit_limit,
       sex,
       if(education IN (0, 5, 6), 4, education) AS education,
       if(marriage = 0, 3, marriage) AS marriage,
       age,
       CASE WHEN pay_0 < -2 THEN -2 WHEN pay_0 > 9 THEN 9 ELSE pay_0 END AS pay_sep,
       CASE WHEN pay_2 < -2 THEN -2 WHEN pay_2 > 9 THEN 9 ELSE pay_2 END AS pay_aug,
       CASE WHEN pay_3 < -2 THEN -2 WHEN pay_3 > 9 THEN 9 ELSE pay_3 END AS pay_jul,
       CASE WHEN pay_4 < -2 THEN -2 WHEN pay_4 > 9 THEN 9 ELSE pay_4 END AS pay_jun,
       CASE WHEN pay_5 < -2 THEN -2 WHEN pay_5 > 9 THEN 9 ELSE pay_5 END AS pay_may,
       CASE WHEN pay_6 < -2 THEN -2 WHEN pay_6 > 9 THEN 9 ELSE pay_6 END AS pay_apr,
       if(isfinite(bill_amt1), bill_amt1, NULL) AS bill_sep,
       if(isfinite(bill_amt2), bill_amt2, NULL) AS bill_aug,
       if(isfinite(bill_amt3), bill_amt3, NULL) AS bill_jul,
       if(isfinite(bill_amt4), bill_amt4, NULL) AS bill_jun,
       if(isfinite(bill_amt5), bill_amt5, NULL) AS bill_may,
       if(isfinite(bill_amt6), bill_amt6, NULL) AS bill_apr,
       if(isfinite(pay_amt1), pay_amt1, NULL) AS paid_sep,
       if(isfinite(pay_amt2), pay_amt2, NULL) AS paid_aug,
       if(isfinite(pay_amt3), pay_amt3, NULL) AS paid_jul,
       if(isfinite(pay_amt4), pay_amt4, NULL) AS paid_jun,
       if(isfinite(pay_amt5), pay_amt5, NULL) AS paid_may,
       if(isfinite(pay_amt6), pay_amt6, NULL) AS paid_apr,
       default_next_month AS label
FROM card_accounts
GROUP BY ALL
