-- uses: decoded_messages
-- Well-formed messages with a valid key, at the one of three days that is nearest to their arrival.
SELECT * EXCLUDE (same_day),
       list_min(list_transform([-1, 0, 1], lambda shift: {
           'distance': abs(epoch_us(same_day + to_days(shift)) - epoch_us(broker_ts)),
           'instant': same_day + to_days(shift)
       })).instant AS event_time
FROM (
    SELECT *, CAST(broker_ts AS DATE) + TRY_CAST(ts AS TIME) AS same_day
    FROM decoded_messages
    WHERE reason IS NULL AND server_id <> ''
      AND regexp_full_match(ts, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
)
