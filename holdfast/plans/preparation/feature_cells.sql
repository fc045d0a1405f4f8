-- Feature rows, each repeated for every model feature with its position and its number or category.
WITH long AS (
    SELECT
        *,
        unnest(range(26)) AS place,
        unnest([
            'tenure', 'monthly_charges', 'total_charges', 'addon_missing_count', 'avg_monthly_charge_hist',
            'gender', 'senior_citizen', 'partner', 'dependents', 'phone_service', 'multiple_lines',
            'internet_service', 'online_security', 'online_backup', 'device_protection', 'tech_support',
            'streaming_tv', 'streaming_movies', 'contract', 'paperless_billing', 'payment_method',
            'tenure_bin', 'is_new_client', 'is_month_to_month', 'is_electronic_check', 'is_fiber_optic'
        ]) AS feature,
        unnest([tenure, monthly_charges, total_charges, addon_missing_count, avg_monthly_charge_hist])
            AS number_value,
        unnest([
            NULL, NULL, NULL, NULL, NULL,
            gender, senior_citizen, partner, dependents, phone_service, multiple_lines,
            internet_service, online_security, online_backup, device_protection, tech_support,
            streaming_tv, streaming_movies, contract, paperless_billing, payment_method,
            tenure_bin, is_new_client, is_month_to_month, is_electronic_check, is_fiber_optic
        ]) AS category
    FROM {{input}}
)
SELECT *, place < 5 AS is_numeric FROM long
