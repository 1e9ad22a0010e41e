SELECT count(*) AS rows_before,
       (SELECT count(*) FROM (SELECT DISTINCT geolocation_zip_code_prefix FROM geolocation)) AS rows_after
FROM geolocation
