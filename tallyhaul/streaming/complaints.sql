FROM rating_history WHERE provider_id IS NOT NULL AND rating_value IN (1, 2) AND ignore_rating IS NOT TRUE
