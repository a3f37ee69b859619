round((sum(active_value * active_weight) / nullif(sum(active_weight), 0) * 100)$as_printed, 1)::DOUBLE
