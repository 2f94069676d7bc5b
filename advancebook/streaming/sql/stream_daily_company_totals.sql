SELECT recorded_day, group_key, count(*) AS disbursements, $total(amount) AS amount,
       count(*) FILTER (opened_date < recorded_day) AS booked_late
FROM (SELECT *, make_timestamp(epoch_us(recorded_at))::DATE AS recorded_day FROM $feed_advances)
GROUP BY ALL
