-- uses: doses
SELECT * FROM doses WHERE delay BETWEEN INTERVAL 0 HOUR AND INTERVAL 24 HOUR
