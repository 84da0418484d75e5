-- uses: exposure, outcome
SELECT * FROM exposure JOIN outcome USING (stay_id)
