SELECT provider_id, country_code, group_name, city_name AS listed_city
FROM stores_dim
WHERE country_code IS NOT NULL AND group_name IS NOT NULL
