WITH counts AS (
    SELECT
        contract,
        least(tenure, 72) AS tenure,
        count(*) FILTER (churn = 'Yes' AND customer.tenure <= 72) AS churned,
        count(*) - churned AS censored
    FROM subscribers AS customer
    WHERE churn IN ('Yes', 'No') AND customer.tenure >= 0
    GROUP BY 1, 2
), exposed AS (
    SELECT *, sum(churned + censored) OVER (PARTITION BY contract ORDER BY tenure DESC)::BIGINT AS at_risk FROM counts
)
SELECT
    *,
    churned / at_risk AS hazard,
    product(1 - churned / at_risk) OVER so_far AS survival,
    survival * sqrt(sum(churned / at_risk / greatest(at_risk - churned, 1)) OVER so_far) AS standard_error
FROM exposed
WINDOW so_far AS (PARTITION BY contract ORDER BY tenure)
