-- The label of every status code.
SELECT code, code[1] || lower(replace(code[2:], '_', ' ')) AS label
FROM unnest([
    'COMPLETED', 'RECRUITING', 'TERMINATED', 'WITHDRAWN', 'SUSPENDED', 'NOT_YET_RECRUITING',
    'ENROLLING_BY_INVITATION', 'NO_LONGER_AVAILABLE', 'TEMPORARILY_NOT_AVAILABLE',
    'APPROVED_FOR_MARKETING', 'AVAILABLE', 'WITHHELD'
]) AS regular(code)
UNION ALL VALUES ('ACTIVE_NOT_RECRUITING', 'Active, not recruiting'), ('UNKNOWN_STATUS', 'Unknown')
