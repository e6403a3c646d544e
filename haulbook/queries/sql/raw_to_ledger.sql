-- uses: distinct_deliveries as dds_deliveries, listed_couriers as dds_couriers, courier_ledger
SELECT * FROM courier_ledger
