SELECT region, count(*) AS people,
       count(*) FILTER (WHERE smoker = 'yes') AS smokers_people,
       count(*) FILTER (WHERE bmi > 30) AS obesity_people,
       CAST(sum(charges) AS DECIMAL(38,7)) AS ins_pays
FROM insurance_core GROUP BY region
