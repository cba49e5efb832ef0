SELECT transaction_id, account_id, transaction_type, typed_money AS amount,
       typed_time AS transaction_date, merchant_name, typed_flag AS is_fraud,
       if(transaction_id IN (SELECT transaction_id FROM fact_transactions), 'updated', 'inserted')
           AS merge_action
FROM newest_transactions
UNION ALL
SELECT *, 'kept' FROM fact_transactions ANTI JOIN newest_transactions USING (transaction_id)
