SELECT * FROM event_feed
