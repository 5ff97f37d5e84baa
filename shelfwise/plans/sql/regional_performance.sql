WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
cur AS (SELECT s.region, p.category, l.customer_id, l.total_revenue, l.gross_profit
        FROM lines l JOIN dim_stores s ON l.store_id = s.store_id JOIN dim_products p ON l.product_id = p.product_id
        WHERE l.date >= DATE '2024-01-01' AND l.date < DATE '2025-01-01'),
reg AS (SELECT region, sum(total_revenue) AS revenue, sum(gross_profit) AS profit, count(*) AS txns,
               count(DISTINCT customer_id) AS customers FROM cur GROUP BY region),
prev AS (SELECT s.region, sum(l.total_revenue) AS prev FROM lines l JOIN dim_stores s ON l.store_id = s.store_id
         WHERE l.date >= DATE '2023-01-01' AND l.date < DATE '2024-01-01' GROUP BY s.region),
cat AS (SELECT region, category, sum(total_revenue) AS r FROM cur WHERE category IS NOT NULL GROUP BY region, category),
top AS (SELECT region, category AS top_category
        FROM (SELECT *, row_number() OVER (PARTITION BY region ORDER BY r DESC, category) AS n FROM cat) WHERE n = 1),
cnt AS (SELECT region, count(*) AS store_count FROM dim_stores GROUP BY region),
kept AS (SELECT reg.*, prev.prev, top.top_category, cnt.store_count
         FROM reg JOIN prev ON reg.region = prev.region LEFT JOIN top ON reg.region = top.region
         LEFT JOIN cnt ON reg.region = cnt.region
         WHERE reg.region IS NOT NULL)
SELECT region, CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(profit AS DECIMAL(22,2)) AS profit,
       profit::DOUBLE / NULLIF(revenue::DOUBLE, 0) AS margin, CAST(txns AS BIGINT) AS txns,
       CAST(customers AS BIGINT) AS customers, revenue::DOUBLE / NULLIF(txns::DOUBLE, 0) AS aov,
       (revenue - prev)::DOUBLE / NULLIF(prev::DOUBLE, 0) AS yoy, top_category, CAST(store_count AS BIGINT) AS store_count
FROM kept
UNION ALL
SELECT 'TOTAL', CAST(sum(revenue) AS DECIMAL(22,2)), CAST(sum(profit) AS DECIMAL(22,2)),
       sum(profit)::DOUBLE / NULLIF(sum(revenue)::DOUBLE, 0), CAST(sum(txns) AS BIGINT),
       (SELECT CAST(count(DISTINCT customer_id) AS BIGINT) FROM cur WHERE region IN (SELECT region FROM kept)),
       sum(revenue)::DOUBLE / NULLIF(sum(txns)::DOUBLE, 0), CAST(NULL AS DOUBLE), CAST(NULL AS VARCHAR),
       CAST(sum(store_count) AS BIGINT)
FROM kept
