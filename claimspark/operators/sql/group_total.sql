SELECT drg_code, sum(total_discharges)::BIGINT AS total_patients FROM claims GROUP BY drg_code
