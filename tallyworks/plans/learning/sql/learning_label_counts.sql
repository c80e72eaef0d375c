-- uses: silver_enrolments gold_learner_engagement gold_dropout_reenrolment
SELECT *, count(*) AS n_rows
FROM (
    SELECT 'status' AS column_name, status AS label FROM silver_enrolments
    UNION ALL SELECT 'engagement_status', engagement_status FROM gold_learner_engagement
    UNION ALL SELECT 'is_reenrolment', is_reenrolment FROM gold_dropout_reenrolment
    UNION ALL SELECT 'learner_outcome', learner_outcome FROM gold_dropout_reenrolment
)
GROUP BY ALL
