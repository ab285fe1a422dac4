-- Every delivery, flattened, with its time in UTC.
SELECT event_id, type, repo.id AS repo_id, repo.name AS name, actor.id AS actor_id,
       actor.login AS login, make_timestamp(epoch_us(created_at)) AS created_at, archive_day
FROM archive_events
