SELECT field_name, cell AS found_value, count(*) AS row_count
FROM {{subscriber_cells}}
WHERE has_domain AND NOT in_domain
GROUP BY ALL
