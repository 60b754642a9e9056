SELECT event_dt::DATE AS event_day, event_type, count(*) AS hits,
       count(DISTINCT passport) AS passports
FROM report GROUP BY 1, 2
