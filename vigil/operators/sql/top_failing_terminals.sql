, counts AS (
    SELECT transaction_date::DATE AS day, terminal, count(*) AS failures
    FROM fact
    WHERE oper_result = 'FAILURE' AND terminal IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT day, rank, terminal, failures FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY failures DESC, terminal)::INT AS rank
    FROM counts)
WHERE rank <= 10
