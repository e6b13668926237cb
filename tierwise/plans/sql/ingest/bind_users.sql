SELECT * FROM warehouse_accounts
