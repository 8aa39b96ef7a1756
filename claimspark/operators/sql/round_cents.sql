SELECT claim_id, round(round(100 * base_charge * charge_factor, 8)) / 100 AS list_price
FROM claim_drafts JOIN drg_catalog USING (drg_code)
