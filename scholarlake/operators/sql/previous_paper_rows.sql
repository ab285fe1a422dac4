WITH paper_dump AS (FROM paper_dump_prev)
FROM {{paper_rows}}
