SELECT DISTINCT name FROM {{link_rows}} WHERE name IS NOT NULL
