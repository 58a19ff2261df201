SELECT object_name, generation, min(bucket) AS bucket, min(size_bytes) AS size_bytes, min(publish_time) AS first_publish,
       count(DISTINCT message_id) AS notices, count(*) AS deliveries
FROM file_notices WHERE event_type = 'OBJECT_FINALIZE' GROUP BY object_name, generation
