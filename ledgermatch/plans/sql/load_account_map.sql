WITH rows AS (
    SELECT DISTINCT account_name, account_currency, account_number, swift_code, sierra_account_numbers,
           country, recon_name, reconid, recon_process, source, closing_balance, account_name_curr, acc_num
    FROM account_map
)
SELECT r.*,
       r.sierra_account_numbers IS NOT NULL
         AND (SELECT count(*) FROM rows o WHERE o.sierra_account_numbers = r.sierra_account_numbers) > 1 AS dup_entity,
       r.account_number IS NOT NULL
         AND (SELECT count(*) FROM rows o WHERE o.account_number = r.account_number) > 1 AS dup_account
FROM rows r
