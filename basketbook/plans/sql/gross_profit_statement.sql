SELECT * FROM profit_statement
