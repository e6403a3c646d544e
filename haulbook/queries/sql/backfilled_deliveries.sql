-- uses: backfilled_payloads
SELECT id, workflow_value, NULL::TIMESTAMP AS from_date FROM backfilled_payloads WHERE feed = 'deliveries'
