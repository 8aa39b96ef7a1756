SELECT claim_id, total_discharges,
       trunc(total_discharges
             * if(diagnosis_category IN ('Cardiovascular', 'Infectious'), 0.2, 0.1)::DOUBLE
             * readmit_factor)::BIGINT AS readmitted_30day
FROM claim_drafts JOIN drg_catalog USING (drg_code)
