SELECT event_id, _file, _pos, CASE WHEN card_hash IS NOT NULL THEN sha256('transitlake' || card_hash) END AS card_token
FROM turnstile_taps
