-- The observation each detail request names.
SELECT r.request_id, h.id, h.title, h.price, h.availability, h.source, h.download, h.comments
FROM detail_requests r JOIN price_history h ON h.id = r.observation_id
