WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
w AS (SELECT isoyear(date) AS iso_year, week(date) AS iso_week, sum(total_revenue) AS weekly_revenue
      FROM lines GROUP BY 1, 2),
f AS (SELECT *, CAST(sum(weekly_revenue) OVER fr * 100 AS HUGEINT) AS s, count(weekly_revenue) OVER fr AS c
      FROM w WINDOW fr AS (ORDER BY iso_year, iso_week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW))
SELECT CAST(iso_year AS INTEGER) AS iso_year, CAST(iso_week AS INTEGER) AS iso_week,
       CAST(weekly_revenue AS DECIMAL(22,2)) AS weekly_revenue,
       CAST(CASE WHEN c > 0 THEN CAST((CASE WHEN s < 0 THEN -1 ELSE 1 END) * ((abs(s) * 2 + c) // (2 * c))
                 AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(22,2)) AS moving_avg_4w
FROM f
