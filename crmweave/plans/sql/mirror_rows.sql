-- The rows of all mirror tables; a column that a table lacks is null.
SELECT 'accounts' AS table_name, * FROM accounts
UNION ALL BY NAME SELECT 'contacts' AS table_name, * FROM contacts
UNION ALL BY NAME SELECT 'leads' AS table_name, * FROM leads
UNION ALL BY NAME SELECT 'deals' AS table_name, * FROM deals
