WITH pairs AS (
  SELECT upper(customer_state) AS state, customer_city AS city FROM customers
  UNION ALL SELECT upper(seller_state), seller_city FROM sellers
  UNION ALL SELECT upper(geolocation_state), geolocation_city FROM geolocation
),
spelt AS (
  SELECT state, city, trim(city) AS trimmed, strip_accents(lower(regexp_replace(trim(city), '\s+', ' ', 'g'))) AS plain, count(*) AS n_rows
  FROM pairs GROUP BY ALL
),
best AS (
  SELECT state, plain, trimmed, row_number() OVER (PARTITION BY state, plain ORDER BY sum(n_rows) DESC, trimmed) AS place
  FROM spelt GROUP BY 1, 2, 3
)
SELECT s.state, s.city, b.trimmed AS standard_city, s.n_rows
FROM spelt s JOIN best b ON b.state = s.state AND b.plain = s.plain AND b.place = 1
