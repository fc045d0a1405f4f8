-- The feature row of each valid request.
WITH payloads AS (
    SELECT request_id, map_from_entries(list((field_name, given))) AS given
    FROM {{request_members}}
    ANTI JOIN {{validate_requests}} USING (request_id)
    GROUP BY request_id
),
raw AS (
    SELECT
        request_id,
        sent_at,
        received_at,
        given['customer_id'] AS customer_id,
        given['gender'] AS gender,
        given['senior_citizen']::DOUBLE::INT AS senior_citizen,
        given['partner'] AS partner,
        given['dependents'] AS dependents,
        given['tenure']::DOUBLE::INT AS tenure,
        given['phone_service'] AS phone_service,
        given['multiple_lines'] AS multiple_lines,
        given['internet_service'] AS internet_service,
        given['online_security'] AS online_security,
        given['online_backup'] AS online_backup,
        given['device_protection'] AS device_protection,
        given['tech_support'] AS tech_support,
        given['streaming_tv'] AS streaming_tv,
        given['streaming_movies'] AS streaming_movies,
        given['contract'] AS contract,
        given['paperless_billing'] AS paperless_billing,
        given['payment_method'] AS payment_method,
        given['monthly_charges']::DOUBLE AS monthly_charges,
        given['total_charges'] AS total_charges
    FROM payloads
    JOIN {{request_bodies}} USING (request_id)
),
cleaned AS {{cleaned_rows raw}}
SELECT * FROM {{feature_rows cleaned}}
