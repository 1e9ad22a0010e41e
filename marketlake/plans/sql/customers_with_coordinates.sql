WITH first_city AS (
  SELECT geolocation_zip_code_prefix AS zip, min(geolocation_city) AS city
  FROM geolocation GROUP BY 1
),
first_place AS (
  SELECT f.zip, f.city, min(g.geolocation_state) AS state
  FROM geolocation g JOIN first_city f
    ON g.geolocation_zip_code_prefix IS NOT DISTINCT FROM f.zip AND g.geolocation_city = f.city
  GROUP BY 1, 2
),
sums AS (
  SELECT g.geolocation_zip_code_prefix,
         CAST(replace(CAST(sum(CAST(CAST(g.geolocation_lat AS VARCHAR) AS DECIMAL(38,18))) AS VARCHAR), '.', '') AS HUGEINT) AS lat_units,
         CAST(replace(CAST(sum(CAST(CAST(g.geolocation_lng AS VARCHAR) AS DECIMAL(38,18))) AS VARCHAR), '.', '') AS HUGEINT) AS lng_units,
         CAST(count(*) AS HUGEINT) AS n,
         any_value(p.city) AS geolocation_city,
         any_value(p.state) AS geolocation_state
  FROM geolocation g JOIN first_place p ON g.geolocation_zip_code_prefix IS NOT DISTINCT FROM p.zip
  GROUP BY 1
),
centroids AS (
  SELECT geolocation_zip_code_prefix,
         CAST(CAST(sign(lat_units) * ((2 * abs(lat_units) + n) // (2 * n)) AS VARCHAR) || 'e-18' AS DOUBLE) AS geolocation_lat,
         CAST(CAST(sign(lng_units) * ((2 * abs(lng_units) + n) // (2 * n)) AS VARCHAR) || 'e-18' AS DOUBLE) AS geolocation_lng,
         geolocation_city, geolocation_state
  FROM sums
),
customers_c AS (
  SELECT c.*, z.geolocation_lat, z.geolocation_lng
  FROM customers c LEFT JOIN centroids z ON z.geolocation_zip_code_prefix = c.customer_zip_code_prefix
)
SELECT * FROM customers_c
