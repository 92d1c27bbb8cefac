SELECT partition_key, count(*) AS approx_deliveries, count(*) / sum(count(*)) OVER () AS approx_share
FROM stream_messages GROUP BY partition_key QUALIFY approx_share >= 0.01
