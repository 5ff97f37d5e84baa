WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
t AS (SELECT CAST(sum(total_revenue) AS DECIMAL(22,2)) AS rev, CAST(sum(gross_profit) AS DECIMAL(22,2)) AS prof,
             count(DISTINCT customer_id) AS cust, count(*) AS n, count(total_revenue) AS rn,
             CAST(sum(gross_profit) * 100 AS HUGEINT) AS pc, CAST(sum(total_revenue) * 100 AS HUGEINT) AS rc
      FROM lines WHERE date >= DATE '2024-12-01' AND date < DATE '2025-01-01')
SELECT 'Total Revenue' AS kpi_name, CAST(round(rev, 0) AS DECIMAL(22,2)) AS kpi_value, '$' AS kpi_unit FROM t
UNION ALL SELECT 'Total Gross Profit', CAST(round(prof, 0) AS DECIMAL(22,2)), '$' FROM t
UNION ALL SELECT 'GP Margin %',
       CAST(CASE WHEN rc <> 0 THEN CAST((CASE WHEN (pc < 0) <> (rc < 0) THEN -1 ELSE 1 END)
            * ((abs(pc) * 20000 + abs(rc)) // (2 * abs(rc))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(22,2)), '%' FROM t
UNION ALL SELECT 'Unique Customers', CAST(cust AS DECIMAL(22,2)), 'count' FROM t
UNION ALL SELECT 'Total Transactions', CAST(n AS DECIMAL(22,2)), 'count' FROM t
UNION ALL SELECT 'Avg Order Value',
       CAST(CASE WHEN rn > 0 THEN CAST((CASE WHEN rc < 0 THEN -1 ELSE 1 END) * ((abs(rc) * 2 + rn) // (2 * rn))
            AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(22,2)), '$' FROM t
