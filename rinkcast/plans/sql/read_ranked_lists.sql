WITH {{lists}}
SELECT list_id, source, edition, position, value FROM listed
