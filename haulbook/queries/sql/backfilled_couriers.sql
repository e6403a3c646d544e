-- uses: backfilled_payloads
SELECT id, workflow_value FROM backfilled_payloads WHERE feed = 'couriers'
