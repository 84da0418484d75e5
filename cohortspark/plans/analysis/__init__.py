"""Treatment effect estimation from the analysis table: imputation, matching and regression."""
