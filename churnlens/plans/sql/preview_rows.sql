-- The first ten customer rows as stored, in key order.
SELECT customer_id, name, city, gender, age FROM customers
ORDER BY customer_id NULLS FIRST, name NULLS FIRST, city NULLS FIRST, gender NULLS FIRST, age NULLS FIRST
LIMIT 10
