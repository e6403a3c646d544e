-- uses: backfilled_deliveries as stg_deliveries, backfilled_couriers as stg_couriers, raw_to_ledger
SELECT * FROM raw_to_ledger
