WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
c AS (SELECT channel, count(*) AS txns, sum(total_revenue) AS revenue FROM lines GROUP BY channel)
SELECT channel, CAST(txns AS BIGINT) AS txns, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       txns::DOUBLE / NULLIF((sum(txns) OVER ())::DOUBLE, 0) AS txn_share,
       revenue::DOUBLE / NULLIF((sum(revenue) OVER ())::DOUBLE, 0) AS revenue_share,
       revenue::DOUBLE / NULLIF(txns::DOUBLE, 0) AS aov
FROM c
