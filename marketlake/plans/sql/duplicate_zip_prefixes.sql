SELECT geolocation_zip_code_prefix, count(*) AS "count"
FROM geolocation GROUP BY 1 HAVING count(*) > 1
