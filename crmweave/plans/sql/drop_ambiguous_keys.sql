SELECT id, contact_email, company_name, last_name, list_name
FROM prospects QUALIFY count(contact_email) OVER (PARTITION BY contact_email) < 2
