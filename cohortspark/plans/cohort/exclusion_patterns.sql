-- uses: exclusion_flag_lists
SELECT array_to_string([coalesce(flag::INT::TEXT, '?') FOR flag IN flags], '') AS pattern,
       removed_at_step, count(*) AS n_stays
FROM exclusion_flag_lists
GROUP BY ALL
