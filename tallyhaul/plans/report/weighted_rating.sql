round((sum(rating_value * rating_weight) / nullif(sum(rating_weight), 0))$as_printed, 3)::DOUBLE
