WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
d AS (SELECT date, CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS t FROM (SELECT DISTINCT date FROM lines)),
last AS (SELECT max(date) AS last, max(t) AS tl FROM d),
f AS (SELECT CAST(last + INTERVAL (k) DAY AS DATE) AS date, CAST(tl + k AS INTEGER) AS t FROM last, range(1, 91) r(k)),
u AS (SELECT date, t, false AS is_future FROM d UNION ALL SELECT date, t, true FROM f)
SELECT date, t, is_future, CAST(month(date) = 2 AS INTEGER) AS m_2, CAST(month(date) = 3 AS INTEGER) AS m_3, CAST(month(date) = 4 AS INTEGER) AS m_4, CAST(month(date) = 5 AS INTEGER) AS m_5, CAST(month(date) = 6 AS INTEGER) AS m_6, CAST(month(date) = 7 AS INTEGER) AS m_7, CAST(month(date) = 8 AS INTEGER) AS m_8, CAST(month(date) = 9 AS INTEGER) AS m_9, CAST(month(date) = 10 AS INTEGER) AS m_10, CAST(month(date) = 11 AS INTEGER) AS m_11, CAST(month(date) = 12 AS INTEGER) AS m_12
FROM u
