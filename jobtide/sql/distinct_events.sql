-- Each feedback event once.
SELECT DISTINCT * FROM feedback_events
