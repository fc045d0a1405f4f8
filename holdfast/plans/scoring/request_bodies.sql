-- Each request once, with `body` null unless it is a strict JSON object. DuckDB's parser alone would also
-- take trailing commas, NaN and infinities.
SELECT
    *,
    CASE
        WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
            AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN payload
    END AS body
FROM (SELECT DISTINCT * FROM score_requests)
