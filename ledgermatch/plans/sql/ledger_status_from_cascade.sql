-- uses: cascade_ledger
SELECT * FROM cascade_ledger
