SELECT date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start,
       count(*) AS n_processed, count(raw_xml) AS n_success, count(*) - count(raw_xml) AS n_failed,
       coalesce(sum(strlen(raw_xml)), 0)::BIGINT AS n_bytes
FROM xml_responses GROUP BY hour_start
