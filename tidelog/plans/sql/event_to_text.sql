-- The bean text form of each distinct event.
SELECT DISTINCT event_id, 'EventMessage [name=' || coalesce(name, 'null') || ']' AS text_form FROM outgoing_events
