WITH traced AS (
    SELECT *, coalesce(source_sha256 IN (SELECT source_sha256 FROM scoring_runs), false) AS known
    FROM stored_predictions
)
SELECT
    count(*) AS predictions,
    count(DISTINCT customer_id) AS customers,
    count(*) FILTER (churn_class = 'Yes') AS yes_rows,
    count(*) FILTER (churn_class = 'No') AS no_rows,
    predictions - yes_rows - no_rows AS invalid_classes,
    count(*) FILTER (known) AS with_source,
    count(*) FILTER (NOT known) AS orphans,
    count(DISTINCT source_sha256) FILTER (NOT known) AS unknown_sources,
    min(churn_prob) AS min_prob,
    max(churn_prob) AS max_prob
FROM traced
