, rules(event_type) AS (
    VALUES ('blacklisted_passport'), ('invalid_contract'), ('city_hop'), ('amount_guess')
),
per_rule AS (
    SELECT r.event_type, (SELECT count(*) FROM report p WHERE p.event_type = r.event_type) AS hits
    FROM rules r
)
SELECT event_type, hits FROM per_rule
UNION ALL SELECT 'total', sum(hits)::BIGINT FROM per_rule
