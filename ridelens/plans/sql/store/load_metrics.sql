SELECT *, CAST(NULL AS BIGINT) AS source_seq FROM metric_store
UNION ALL
SELECT * EXCLUDE (document, payload) FROM ${loaded_envelopes}
