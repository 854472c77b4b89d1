-- Distinct message rows with a receiver.
SELECT DISTINCT * FROM message_actions WHERE receiver_id IS NOT NULL
