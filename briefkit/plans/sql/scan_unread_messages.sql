-- Unread messages numbered in mailbox order.
SELECT CAST(row_number() OVER (ORDER BY message_id) AS INTEGER) AS sequence,
       message_id, subscription_id, received_at, raw
FROM messages WHERE NOT seen
