SELECT provider_id, provider_name, city_name
FROM ($matched_catalogue)
WHERE (provider_status, lifecycle_status) = ('active', 'ready_for_work')
