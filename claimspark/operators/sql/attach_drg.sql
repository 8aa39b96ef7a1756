SELECT drg_code, * EXCLUDE (drg_code) FROM claim_drafts JOIN drg_catalog USING (drg_code)
