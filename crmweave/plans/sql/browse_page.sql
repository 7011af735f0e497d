SELECT row_number() OVER (ORDER BY last_name DESC NULLS LAST, id) AS row_no, id, last_name, first_name, email,
    count(*) OVER () AS total_rows, ceil(count(*) OVER () / 50)::BIGINT AS total_pages
FROM contacts WHERE deleted_at IS NULL
QUALIFY row_no BETWEEN 51 AND 100
