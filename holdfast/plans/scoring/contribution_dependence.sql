SELECT feature, number_value, category, rank, count(*) AS customers, min(contribution) AS contribution
FROM {{validation_contributions}}
JOIN {{explain_model}} USING (feature)
WHERE rank <= 3
GROUP BY ALL
