-- uses: cohort, assessed_outcome
SELECT * FROM assessed_outcome SEMI JOIN cohort USING (stay_id)
