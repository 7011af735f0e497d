WITH labelled AS (
    SELECT d.*, (
        SELECT a.industry FROM accounts a WHERE a.deleted_at IS NULL AND a.source_id = d.account_id ORDER BY a.id LIMIT 1
    ) AS industry
    FROM deals d WHERE d.deleted_at IS NULL
)
SELECT industry, stage, count(*) AS deal_count, count(DISTINCT account_id) AS account_count,
    sum(amount)::DECIMAL(25, 2) AS total_amount
FROM labelled GROUP BY ALL
ORDER BY deal_count DESC, industry NULLS LAST, stage NULLS LAST LIMIT 500
