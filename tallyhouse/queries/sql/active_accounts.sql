SELECT count(*) AS active_accounts FROM dim_accounts WHERE status = 'Active'
