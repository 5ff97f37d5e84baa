SELECT *, CAST(date_trunc('month', date) AS DATE) AS month_start FROM fact_transactions
