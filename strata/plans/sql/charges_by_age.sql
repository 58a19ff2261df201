SELECT age, CAST(sum(charges) AS DECIMAL(38,7)) AS ins_pays FROM insurance_core GROUP BY age
