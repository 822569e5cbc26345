WITH documents AS (
    SELECT seq, CASE WHEN json_valid(try(decode(msg_value))) THEN try(decode(msg_value)) END AS document
    FROM result_messages
), fields AS (
    SELECT document, document -> 'payload' AS payload,
           lower(payload ->> 'metricid') AS metricid,
           payload ->> 'metrictype' AS metrictype,
           try_cast(payload ->> 'value' AS DOUBLE) AS metricvalue,
           timezone('UTC', try_strptime(payload ->> 'timestamp', '%Y-%m-%d %H:%M:%S')) AS metrictime,
           try_cast(payload ->> 'routeid' AS BIGINT) AS routeid,
           payload ->> 'transporttype' AS transporttype,
           payload ->> 'operatorname' AS operatorname,
           payload ->> 'passengername' AS passengername,
           seq AS source_seq
    FROM documents
    WHERE json_type(document, '/schema') = 'OBJECT' AND json_type(document, '/payload') = 'OBJECT'
)
SELECT *
FROM fields
WHERE regexp_full_match(metricid, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
  AND json_type(payload, '/metrictype') = 'VARCHAR'
  AND json_type(payload, '/value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  AND metrictime IS NOT NULL AND length(payload ->> 'timestamp') = 19
  AND ((payload ->> 'routeid') IS NULL OR (json_type(payload, '/routeid') LIKE '%BIGINT' AND routeid IS NOT NULL))
  AND (transporttype IS NULL OR json_type(payload, '/transporttype') = 'VARCHAR')
  AND (operatorname IS NULL OR json_type(payload, '/operatorname') = 'VARCHAR')
  AND (passengername IS NULL OR json_type(payload, '/passengername') = 'VARCHAR')
  AND greatest(length(metrictype), length(transporttype), length(operatorname), length(passengername)) <= 255
  AND metricid NOT IN (SELECT metricid FROM metric_store)
QUALIFY row_number() OVER (PARTITION BY metricid ORDER BY source_seq) = 1
