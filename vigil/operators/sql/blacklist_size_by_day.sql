, days AS (
    SELECT DISTINCT try_strptime(regexp_extract(file_name, '(\d{8})\.[^.]*$', 1), '%d%m%Y')::DATE AS file_date
    FROM passport_blacklist WHERE file_date IS NOT NULL
)
SELECT d.file_date,
       (SELECT count(*) FROM bl_fact b WHERE b.effective_from = d.file_date) AS new_pairs,
       (SELECT count(DISTINCT passport) FROM bl_fact b WHERE b.effective_from <= d.file_date) AS listed_passports
FROM days d
