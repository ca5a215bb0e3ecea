WITH
-- include: subscriber_snapshot
SELECT * FROM subscriber_snapshot
