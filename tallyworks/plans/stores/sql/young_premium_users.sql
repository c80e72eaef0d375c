SELECT * FROM user_accounts WHERE age BETWEEN 18 AND 30 AND subscription = 'Premium'
