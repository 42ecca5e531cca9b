-- Null count and share per customer column with nulls, plus the total of missing cells.
SELECT CAST(column_name AS VARCHAR) AS column_name,
       CAST(missing AS BIGINT) AS missing,
       CAST(missing_pct AS DECIMAL(5,2)) AS missing_pct
FROM (
    WITH m AS (
    SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS missing, count(*) AS n FROM customers
    UNION ALL
    SELECT 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS missing, count(*) AS n FROM customers
    UNION ALL
    SELECT 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS missing, count(*) AS n FROM customers
    UNION ALL
    SELECT 'age' AS column_name, count(*) FILTER (WHERE age IS NULL) AS missing, count(*) AS n FROM customers
    UNION ALL
    SELECT 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS missing, count(*) AS n FROM customers
    UNION ALL
    SELECT 'signup_date' AS column_name, count(*) FILTER (WHERE signup_date IS NULL) AS missing, count(*) AS n FROM customers
    )
    SELECT column_name, missing, CAST((20000 * missing + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS missing_pct
    FROM m WHERE missing > 0
    UNION ALL
    SELECT 'TOTAL', sum(missing), NULL FROM m
) AS result
