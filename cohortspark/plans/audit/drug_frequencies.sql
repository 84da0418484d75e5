SELECT trim(lower(drug), ' ') AS drug_name, count(*) AS n_orders,
       count(DISTINCT hadm_id) AS n_admissions, rank() OVER (ORDER BY count(*) DESC) AS use_rank
FROM prescriptions
WHERE drug_name != ''
GROUP BY drug_name
