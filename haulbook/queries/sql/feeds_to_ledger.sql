-- uses: grown_raw_deliveries as stg_deliveries, grown_raw_couriers as stg_couriers, raw_to_ledger
SELECT * FROM raw_to_ledger
