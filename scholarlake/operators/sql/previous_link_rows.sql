WITH link_dump AS (FROM link_dump_prev)
FROM {{link_rows}}
