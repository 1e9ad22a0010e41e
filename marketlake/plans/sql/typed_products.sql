SELECT product_id, product_category_name,
       CAST(product_name_lenght AS SMALLINT) AS product_name_lenght,
       CAST(product_description_lenght AS SMALLINT) AS product_description_lenght,
       CAST(product_photos_qty AS SMALLINT) AS product_photos_qty, CAST(product_weight_g AS INTEGER) AS product_weight_g,
       CAST(product_length_cm AS SMALLINT) AS product_length_cm,
       CAST(product_height_cm AS SMALLINT) AS product_height_cm,
       CAST(product_width_cm AS SMALLINT) AS product_width_cm
FROM products
