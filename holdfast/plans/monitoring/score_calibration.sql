SELECT
    model_name,
    least(floor(churn_prob * 10), 9)::INT AS bin,
    count(*) AS n,
    avg(churn_prob) AS mean_prob,
    avg(positive::INT) AS churn_rate,
    avg((churn_prob - positive::INT) ** 2) AS brier
FROM {{labelled_scores}}
GROUP BY ALL
