-- The dump's rows that name a paper, with a typed date.
SELECT * EXCLUDE (date, parts),
       CASE WHEN parts.y NOT IN ('', '0000') THEN
           try_cast(concat_ws('-', parts.y, coalesce(nullif(parts.m, ''), '1'),
                              coalesce(nullif(parts.d, ''), '1')) AS DATE)
       END AS date
FROM (
    SELECT *, regexp_extract(regexp_replace(date, '^\s+|\s+$', '', 'g'),
                             '(?s)^(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[T ].*)?)?)?$',
                             ['y', 'm', 'd']) AS parts
    FROM paper_dump
    WHERE paper_url IS NOT NULL
)
