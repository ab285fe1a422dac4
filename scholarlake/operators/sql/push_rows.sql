FROM {{event_rows}} WHERE type = 'PushEvent' AND name IS NOT NULL
