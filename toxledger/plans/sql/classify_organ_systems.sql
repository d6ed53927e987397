-- uses: clean_event_rows
SELECT ae_name_clean, arg_min(organ_system, rule_no) AS organ_system,
    arg_min(keyword, rule_no) AS keyword, event_rows
FROM (
    SELECT ae_name_clean, count(*) AS event_rows
    FROM clean_event_rows WHERE ae_name_clean IS NOT NULL GROUP BY ALL
)
LEFT JOIN organ_keywords ON contains(lower(ae_name_clean), keyword)
GROUP BY ae_name_clean, event_rows
