-- uses: baseline_creatinine, egfr_curves
SELECT stay_id, baseline_creat,
       at_knot * least(baseline_creat / knot, 1) ** slope
               * greatest(baseline_creat / knot, 1) ** (-1.2) AS egfr_baseline
FROM baseline_creatinine JOIN egfr_curves USING (stay_id)
