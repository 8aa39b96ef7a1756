SELECT message_id, claim_id, printf('R%03d', message_id) AS receipt FROM claim_feed
