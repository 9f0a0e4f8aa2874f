SELECT * FROM (
    SELECT md5(user_id::VARCHAR) AS hk_user, ts AS ldts, event_type,
           md5(coalesce(event_type, 'None')) AS hdiff
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, ts
                               ORDER BY event_id DESC, event_type DESC NULLS LAST) = 1
)
QUALIFY hdiff IS DISTINCT FROM lag(hdiff) OVER (PARTITION BY hk_user ORDER BY ldts)
