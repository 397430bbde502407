-- Every row of the five logs in one shape.
SELECT lead_code, sent_at AS event_time, 'message' AS channel, status AS result,
    coalesce(status IN ('READ', 'REPLIED'), false) AS reached
FROM messages
UNION ALL
SELECT lead_code, NULL, 'sms', status, coalesce(status = 'DELIVERED', false) FROM sms_receipts
UNION ALL
SELECT lead_code, start_time, 'call', disposition, coalesce(disposition = 'ANSWERED', false) FROM placed_calls
UNION ALL
SELECT lead_code, start_time, 'bot', disposition, coalesce(disposition = 'ANSWERED', false) FROM callbacks
UNION ALL
SELECT lead_code, visited_at, 'visit', outcome, coalesce(outcome = 'MET', false) FROM field_visits
