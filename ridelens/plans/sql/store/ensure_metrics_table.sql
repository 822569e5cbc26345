WITH loaded AS ${loaded_envelopes}, entries AS (
    SELECT source_seq, payload, unnest(listed) AS entry, generate_subscripts(listed, 1) AS place
    FROM (SELECT *, json_extract(document, '$.schema.fields[*]') AS listed FROM loaded)
), declared AS (
    SELECT source_seq, entry ->> 'field' AS column_name, entry ->> 'type' AS given_type,
           (payload ->> ('/' || column_name)) IS NOT NULL AS has_value,
           first_value(given_type) OVER (PARTITION BY column_name ORDER BY source_seq, place) AS declared_type
    FROM entries
    WHERE json_type(entry, '/field') = 'VARCHAR' AND json_type(entry, '/type') = 'VARCHAR'
      AND column_name NOT IN
          ('metricid', 'metrictype', 'value', 'timestamp', 'routeid', 'transporttype', 'operatorname', 'passengername')
), counted AS (
    SELECT column_name, declared_type, min(source_seq) AS first_seq,
           count(DISTINCT source_seq) FILTER (has_value AND given_type = declared_type) AS filled_rows
    FROM declared
    GROUP BY column_name, declared_type
)
SELECT *, (SELECT count(*) FROM metric_store) + (SELECT count(*) FROM loaded) - filled_rows AS null_rows
FROM counted
