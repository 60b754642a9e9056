SELECT terminal_id, effective_from AS change_date,
       CASE WHEN lag(deleted_flg) OVER w IS NULL THEN 'new'
            WHEN deleted_flg THEN 'deleted'
            WHEN lag(deleted_flg) OVER w THEN 'returned'
            ELSE 'changed' END AS change_kind,
       lag(terminal_city) OVER w AS old_city, terminal_city AS new_city
FROM terminal_hist
WINDOW w AS (PARTITION BY terminal_id ORDER BY effective_from)
