SELECT * FROM csv_users
