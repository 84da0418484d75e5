-- uses: analysis_frame
SELECT * FROM analysis_frame
UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (stay_id, beta_blocker, aki))))
