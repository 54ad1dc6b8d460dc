-- Throughput, errors and lag per minute.
SELECT date_trunc('minute', received_at) AS minute_start,
    count(*) AS n_attempts,
    count(*) / 60 AS per_second,
    count(error_code) AS n_failed,
    count(error_code) / count(*) AS error_rate,
    (epoch_us(max(received_at)) - epoch_us(max(event_time))) / 1e6 AS lag_seconds,
    max(epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS worst_delay_seconds
FROM (SELECT DISTINCT * FROM score_log)
GROUP BY ALL
