SELECT v.merchant_name,
       count(DISTINCT v.account_id) AS visitor_accounts,
       count(DISTINCT f.account_id) AS victim_accounts,
       victim_accounts::DOUBLE * 100 / visitor_accounts AS victim_percentage
FROM dated_transactions v
LEFT JOIN (SELECT * FROM dated_transactions WHERE is_fraud) f
  ON f.account_id = v.account_id
 AND f.merchant_name IS DISTINCT FROM v.merchant_name
 AND f.transaction_date > v.transaction_date
 AND f.transaction_date <= v.transaction_date + INTERVAL 720 HOURS
WHERE v.merchant_name IS NOT NULL AND v.is_fraud IS NOT TRUE
GROUP BY v.merchant_name
HAVING visitor_accounts > 10
