-- Rows breaking each declared row rule of the base tables; a NULL rule result passes.
SELECT 'customers' AS table_name, r.rule, r.violations FROM (
    SELECT unnest([
        {'rule': 'name_not_null', 'violations': count(*) FILTER (WHERE name IS NULL)},
        {'rule': 'name_length', 'violations': count(*) FILTER (WHERE length(name) > 100)},
        {'rule': 'gender_values', 'violations': count(*) FILTER (WHERE gender NOT IN ('Male', 'Female', 'Other'))},
        {'rule': 'age_range', 'violations': count(*) FILTER (WHERE age NOT BETWEEN 18 AND 65)},
        {'rule': 'city_not_null', 'violations': count(*) FILTER (WHERE city IS NULL)},
        {'rule': 'city_length', 'violations': count(*) FILTER (WHERE length(city) > 50)},
        {'rule': 'signup_date_not_null', 'violations': count(*) FILTER (WHERE signup_date IS NULL)}
    ], recursive := true) FROM customers
) r
UNION ALL
SELECT 'products', r.rule, r.violations FROM (
    SELECT unnest([
        {'rule': 'name_length', 'violations': count(*) FILTER (WHERE length(product_name) > 100)},
        {'rule': 'category_length', 'violations': count(*) FILTER (WHERE length(category) > 50)},
        {'rule': 'price_positive', 'violations': count(*) FILTER (WHERE price <= 0)}
    ], recursive := true) FROM products
) r
UNION ALL
SELECT 'shop_orders', r.rule, r.violations FROM (
    SELECT unnest([
        {'rule': 'customer_id_not_null', 'violations': count(*) FILTER (WHERE customer_id IS NULL)},
        {'rule': 'payment_method_values', 'violations': count(*) FILTER (WHERE payment_method NOT IN ('UPI', 'Card', 'NetBanking', 'COD'))},
        {'rule': 'order_value_positive', 'violations': count(*) FILTER (WHERE order_value <= 0)}
    ], recursive := true) FROM shop_orders
) r
UNION ALL
SELECT 'order_lines', 'quantity_positive', count(*) FILTER (WHERE quantity <= 0) FROM order_lines
UNION ALL
SELECT 'customer_activity', r.rule, r.violations FROM (
    SELECT unnest([
        {'rule': 'last_login_not_null', 'violations': count(*) FILTER (WHERE last_login IS NULL)},
        {'rule': 'support_tickets_non_negative', 'violations': count(*) FILTER (WHERE support_tickets < 0)}
    ], recursive := true) FROM customer_activity
) r
