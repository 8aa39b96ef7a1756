SELECT claim_id,
       '$' || if(avg_covered_charges < 0, '-', '')
           || format('{:,}', printf('%.0f', abs(avg_covered_charges))::BIGINT) AS bill,
       printf('$%.0fK', avg_covered_charges / 1000) AS short_bill,
       printf('%.1f%%', round(10000 * readmitted_30day / nullif(total_discharges, 0))::BIGINT / 100)
         AS rate
FROM claims
