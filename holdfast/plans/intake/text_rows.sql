-- The data lines of the delivered files, with the text of each field.
WITH lines AS (
    SELECT
        file_id, line_no, header,
        coalesce(len(cells) = len(header), false) AS well_formed,
        CASE WHEN well_formed THEN list_transform(cells, lambda cell: nullif(cell, '')) END AS texts
    FROM {{file_lines}}
    JOIN {{file_headers}} USING (file_id)
    WHERE line_no > 0
)
SELECT
    file_id,
    line_no,
    well_formed,
    texts[list_position(header, 'customer_id')] AS customer_id,
    texts[list_position(header, 'gender')] AS gender,
    texts[list_position(header, 'senior_citizen')] AS senior_citizen,
    texts[list_position(header, 'partner')] AS partner,
    texts[list_position(header, 'dependents')] AS dependents,
    texts[list_position(header, 'tenure')] AS tenure,
    texts[list_position(header, 'phone_service')] AS phone_service,
    texts[list_position(header, 'multiple_lines')] AS multiple_lines,
    texts[list_position(header, 'internet_service')] AS internet_service,
    texts[list_position(header, 'online_security')] AS online_security,
    texts[list_position(header, 'online_backup')] AS online_backup,
    texts[list_position(header, 'device_protection')] AS device_protection,
    texts[list_position(header, 'tech_support')] AS tech_support,
    texts[list_position(header, 'streaming_tv')] AS streaming_tv,
    texts[list_position(header, 'streaming_movies')] AS streaming_movies,
    texts[list_position(header, 'contract')] AS contract,
    texts[list_position(header, 'paperless_billing')] AS paperless_billing,
    texts[list_position(header, 'payment_method')] AS payment_method,
    texts[list_position(header, 'monthly_charges')] AS monthly_charges,
    texts[list_position(header, 'total_charges')] AS total_charges,
    texts[list_position(header, 'churn')] AS churn
FROM lines
