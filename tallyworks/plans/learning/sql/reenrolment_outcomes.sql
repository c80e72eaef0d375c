-- uses: gold_dropout_reenrolment
SELECT is_reenrolment, learner_outcome, count(*) AS learner_count,
       round(avg(assessment_score)::DECIMAL(38,10), 2)::DECIMAL(6,2) AS avg_score,
       round(avg(progress_pct)::DECIMAL(38,10), 2)::DOUBLE AS avg_progress
FROM gold_dropout_reenrolment GROUP BY ALL
