round((sum(acceptance_value * acceptance_weight) / nullif(sum(acceptance_weight), 0) * 100)$as_printed, 1)::DOUBLE
