SELECT
    source_sha256,
    source_path,
    source_rows,
    created_at AS registered_at,
    count(*) OVER (PARTITION BY source_sha256) AS runs,
    (
        SELECT count(DISTINCT score_id)
        FROM score_history
        JOIN scoring_runs AS other USING (run_id)
        WHERE other.source_sha256 = run.source_sha256
    ) AS scores,
    (SELECT count(*) FROM stored_predictions AS kept WHERE kept.source_sha256 = run.source_sha256) AS stored
FROM scoring_runs AS run
WHERE source_sha256 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_sha256 ORDER BY created_at, run_id) = 1
