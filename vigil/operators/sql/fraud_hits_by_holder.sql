SELECT passport,
       (array_agg(fio ORDER BY fio NULLS FIRST, phone NULLS FIRST))[1] AS fio,
       (array_agg(phone ORDER BY fio NULLS FIRST, phone NULLS FIRST))[1] AS phone,
       count(*) AS hits, count(DISTINCT event_type)::INT AS rules,
       min(event_dt) AS first_event, max(event_dt) AS last_event
FROM report GROUP BY passport
