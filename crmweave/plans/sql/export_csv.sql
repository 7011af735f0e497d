SELECT id, nullif(company, '') AS company, nullif(first_name, '') AS first_name, nullif(email, '') AS email,
    annual_revenue, number_of_employees, email_opt_out, nullif(description, '') AS description,
    nullif(custom_fields, '') AS custom_fields, created_at, deleted_at
FROM leads
