SELECT * FROM ledger_backfill
