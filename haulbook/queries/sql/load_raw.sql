-- uses: unseen_payloads
SELECT feed, workflow_value, from_date, to_date FROM unseen_payloads
