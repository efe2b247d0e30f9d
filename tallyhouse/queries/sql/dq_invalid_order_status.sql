SELECT * FROM stored_orders WHERE status NOT IN $statuses
