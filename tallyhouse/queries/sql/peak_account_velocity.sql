SELECT account_id,
       count(*) OVER account AS alert_days,
       min(alert_day) OVER account AS first_alert_day,
       alert_day AS peak_day, txn_count AS peak_count, total_amount AS peak_amount
FROM velocity_windows
WHERE txn_count > 100
WINDOW account AS (PARTITION BY account_id)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY txn_count DESC, alert_day) = 1
