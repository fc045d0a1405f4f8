-- Raw rows, each repeated for every field with that field's spec, text and number.
WITH long AS (
    SELECT
        *,
        unnest(range(1, 22)) AS ordinal,
        unnest([
            customer_id, gender, senior_citizen::VARCHAR, partner, dependents, tenure::VARCHAR,
            phone_service, multiple_lines, internet_service, online_security, online_backup,
            device_protection, tech_support, streaming_tv, streaming_movies, contract, paperless_billing,
            payment_method, monthly_charges::VARCHAR, total_charges, churn
        ]) AS cell
    FROM {{input}}
)
SELECT
    *,
    field_kind IN ('int', 'float') AS is_numeric,
    field_kind IN ('category', 'target') AS has_domain,
    {{text_is_blank cell}} AS is_blank,
    CASE WHEN is_numeric THEN {{number_in_text cell}} END AS x,
    coalesce(list_contains(allowed, cell), false) AS in_domain,
    coalesce(x BETWEEN coalesce(min_value, x) AND coalesce(max_value, x), false) AS in_bounds
FROM long
JOIN field_specs USING (ordinal)
