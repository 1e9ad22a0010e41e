SELECT 'shop_orders' AS "table", CAST(count(*) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'shop_orders') AS INTEGER) AS n_columns, (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns WHERE table_name = 'shop_orders') AS column_names FROM shop_orders
UNION ALL
SELECT 'order_items' AS "table", CAST(count(*) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'order_items') AS INTEGER) AS n_columns, (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns WHERE table_name = 'order_items') AS column_names FROM order_items
UNION ALL
SELECT 'order_payments' AS "table", CAST(count(*) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'order_payments') AS INTEGER) AS n_columns, (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns WHERE table_name = 'order_payments') AS column_names FROM order_payments
UNION ALL
SELECT 'order_reviews' AS "table", CAST(count(*) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'order_reviews') AS INTEGER) AS n_columns, (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns WHERE table_name = 'order_reviews') AS column_names FROM order_reviews
UNION ALL
SELECT 'customers' AS "table", CAST(count(*) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'customers') AS INTEGER) AS n_columns, (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns WHERE table_name = 'customers') AS column_names FROM customers
UNION ALL
SELECT 'sellers' AS "table", CAST(count(*) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'sellers') AS INTEGER) AS n_columns, (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns WHERE table_name = 'sellers') AS column_names FROM sellers
UNION ALL
SELECT 'products' AS "table", CAST(count(*) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'products') AS INTEGER) AS n_columns, (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns WHERE table_name = 'products') AS column_names FROM products
UNION ALL
SELECT 'category_names' AS "table", CAST(count(*) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'category_names') AS INTEGER) AS n_columns, (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns WHERE table_name = 'category_names') AS column_names FROM category_names
UNION ALL
SELECT 'geolocation' AS "table", CAST(count(*) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'geolocation') AS INTEGER) AS n_columns, (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns WHERE table_name = 'geolocation') AS column_names FROM geolocation
