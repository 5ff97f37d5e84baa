WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
w AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(week(date) AS INTEGER) AS week, sum(total_revenue) AS revenue
      FROM lines GROUP BY 1, 2),
m AS (SELECT *, CAST(sum(revenue) OVER last4 * 100 AS HUGEINT) AS cents, count(revenue) OVER last4 AS weeks
      FROM w WINDOW last4 AS (ORDER BY year, week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW))
SELECT year, week, CAST(revenue AS DECIMAL(22,2)) AS weekly_revenue,
       CAST((2 * cents + weeks) // nullif(2 * weeks, 0) / 100.0 AS DECIMAL(22,2)) AS moving_avg_4w
FROM m
