, moments AS (SELECT DISTINCT event_dt, passport, event_type FROM report)
SELECT a.event_type AS rule_a, b.event_type AS rule_b, count(*) AS shared
FROM moments a JOIN moments b
  ON a.event_dt IS NOT DISTINCT FROM b.event_dt AND a.passport = b.passport
 AND a.event_type < b.event_type
GROUP BY 1, 2
