-- uses: aggregate_to_drugs
SELECT drug_name, dose_range, dose_unit, routes, frequencies, is_used_in_combination
FROM aggregate_to_drugs
