SELECT region, count(*) AS obesity_people FROM insurance_core WHERE bmi > 30 GROUP BY region
