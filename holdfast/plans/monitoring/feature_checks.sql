-- The drift check of every feature and `period` of some feature rows; the reference has a null period.
WITH cells AS MATERIALIZED (
    SELECT period, feature, is_numeric, number_value, category FROM {{feature_cells input}}
),
numbers AS (SELECT period, feature AS series, number_value AS x FROM cells WHERE is_numeric),
categories AS (SELECT * FROM cells WHERE NOT is_numeric)
SELECT * RENAME (series AS feature, psi AS measure), 'psi' AS metric FROM {{stability_index numbers}}
UNION ALL BY NAME
SELECT * RENAME (max_shift AS measure), 'categorical_max_shift' AS metric FROM {{category_shift categories}}
