-- Each delivery of a push once per tracked link of its repository.
SELECT archive_day, name, created_at FROM {{push_rows}} e JOIN {{tracked_links}} l USING (name)
