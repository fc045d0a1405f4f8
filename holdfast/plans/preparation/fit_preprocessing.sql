WITH train AS (SELECT * FROM {{split_features}} WHERE split = 'train'),
cells AS {{feature_cells train}},
numbers AS (
    SELECT
        unnest(range(5)) AS place,
        unnest(['tenure', 'monthly_charges', 'total_charges', 'addon_missing_count', 'avg_monthly_charge_hist'])
            AS feature
),
filled AS (
    SELECT
        *,
        coalesce(median(number_value) OVER (PARTITION BY feature), 0) AS fill_value,
        coalesce(number_value, fill_value) AS x
    FROM numbers
    LEFT JOIN cells USING (place, feature)
),
slots AS (
    SELECT
        place, feature, category, fill_value,
        avg(x) AS center,
        if(min(x) = max(x), 1, stddev_pop(x)) AS spread
    FROM filled
    GROUP BY ALL
    UNION ALL
    SELECT
        place, feature, category,
        if(row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) = 1, 1, 0), 0, 1
    FROM cells
    WHERE category IS NOT NULL
    GROUP BY place, feature, category
)
SELECT (row_number() OVER (ORDER BY place, category) - 1)::INT AS slot, * EXCLUDE (place) FROM slots
