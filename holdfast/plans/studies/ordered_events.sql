SELECT *, row_number() OVER (ORDER BY event_at, event_id) AS turn FROM registry_events
