SELECT * FROM busy_accounts
