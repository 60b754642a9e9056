SELECT terminal, count(*) AS operations,
       count(*) FILTER (WHERE oper_result = 'FAILURE') AS failures,
       count(*) FILTER (WHERE oper_result = 'FAILURE') / count(*) AS failure_rate
FROM fact WHERE terminal IS NOT NULL GROUP BY 1
