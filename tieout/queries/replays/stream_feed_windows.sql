SELECT
    time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(hours_back) AS window_start,
    currency,
    count(*) AS record_count,
    count(*) FILTER (status = 'pending') AS pending_count,
    sum(if(status = 'settled', amount, 0))::DECIMAL(28, 2) AS settled_total,
    max(received_day - date)::INTEGER AS max_delay_days
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM records)
GROUP BY ALL
