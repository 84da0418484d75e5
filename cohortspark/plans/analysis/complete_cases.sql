-- uses: analysis_frame, covariate_cells, missingness_report
SELECT * FROM analysis_frame
ANTI JOIN (
    FROM covariate_cells JOIN missingness_report USING (variable) WHERE kept AND value IS NULL
) USING (stay_id)
