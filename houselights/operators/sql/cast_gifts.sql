SELECT * FROM gift_events WHERE to_uuid IN (SELECT uid FROM live_directory WHERE kind = 'actor')
