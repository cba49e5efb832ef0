SELECT account_id,
       CASE WHEN NOT has_old THEN 'added' WHEN NOT has_new THEN 'absent'
            WHEN differing <> '' THEN 'changed' ELSE 'same' END AS difference,
       if(difference = 'changed', differing, NULL) AS changed_columns,
       old_balance, new_balance,
       (coalesce(new_balance, 0) - coalesce(old_balance, 0))::DECIMAL(25, 2) AS balance_change
FROM (
    SELECT account_id, o.account_id IS NOT NULL AS has_old, n.account_id IS NOT NULL AS has_new,
           o.balance AS old_balance, typed_money AS new_balance,
           concat_ws(',',
               if(o.customer_id IS DISTINCT FROM n.customer_id, 'customer_id', NULL),
               if(o.account_type IS DISTINCT FROM n.account_type, 'account_type', NULL),
               if(o.balance IS DISTINCT FROM typed_money, 'balance', NULL),
               if(o.open_date IS DISTINCT FROM typed_day, 'open_date', NULL),
               if(o.status IS DISTINCT FROM n.status, 'status', NULL)) AS differing
    FROM unique_accounts o FULL JOIN newest_accounts n USING (account_id)
)
