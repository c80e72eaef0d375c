SELECT * FROM user_accounts WHERE email IS NOT NULL AND length(username) > 0
