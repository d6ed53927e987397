-- uses: own_arms, clean_event_rows
SELECT drug_name, dose_unit, count(*) AS num_studies, avg(y) AS mean_high_grade_share,
    if(abs(regr_slope(y, x)) < 1e-9, 0, regr_slope(y, x)) AS slope
FROM (SELECT drug_name, dose_unit, study_id, log2(max(dose_amount)) AS x FROM own_arms GROUP BY ALL)
JOIN (
    SELECT study_id, count(*) FILTER (severity_grade >= 3) / count(*) AS y
    FROM clean_event_rows WHERE severity_grade IS NOT NULL GROUP BY study_id
) USING (study_id)
GROUP BY drug_name, dose_unit
HAVING count(*) >= 3 AND count(DISTINCT x) >= 2
