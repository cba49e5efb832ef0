SELECT * FROM latest_days
