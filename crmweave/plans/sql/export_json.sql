SELECT id, deal_name, account_id, stage, amount, close_date, description, created_at, deleted_at,
    len(json_keys(to_json(deals)))::INT AS key_count
FROM deals
