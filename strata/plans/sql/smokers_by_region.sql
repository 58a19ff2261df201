SELECT region, count(*) AS smokers_people FROM insurance_core WHERE smoker = 'yes' GROUP BY region
