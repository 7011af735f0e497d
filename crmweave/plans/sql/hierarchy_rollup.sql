WITH family AS (SELECT unnest(path) AS id, id AS member FROM @account_paths),
owned AS (
    SELECT d.id AS deal_id, amount,
        (SELECT min(a.id) FROM accounts a WHERE a.deleted_at IS NULL AND a.source_id = nullif(d.account_id, '')) AS member
    FROM deals d WHERE deleted_at IS NULL
)
SELECT id, count(DISTINCT member) AS family_accounts, count(deal_id) AS family_deals,
    coalesce(sum(amount) FILTER (member = id), 0)::DECIMAL(25, 2) AS own_amount,
    coalesce(sum(amount), 0)::DECIMAL(25, 2) AS family_amount
FROM family LEFT JOIN owned USING (member) GROUP BY id
