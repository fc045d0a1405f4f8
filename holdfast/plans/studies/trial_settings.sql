-- Each trial with readable params, and those as a sorted list of key=JSON value.
WITH readable AS (
    SELECT trial_id, params
    FROM experiment_runs
    WHERE json_valid(params) AND regexp_matches(params, '^\s*\{') AND NOT regexp_matches(params, ',\s*\}\s*$')
),
members AS (
    SELECT trial_id, member.key, arg_max(member.value, member.id) AS setting
    FROM readable, json_each(params) AS member
    GROUP BY ALL
)
SELECT trial_id, coalesce(list(key || '=' || setting ORDER BY key) FILTER (key IS NOT NULL), []) AS settings
FROM readable
LEFT JOIN members USING (trial_id)
GROUP BY trial_id
