-- One run id and ingestion time for every landing of the run.
SELECT DISTINCT landing_seq, 'run-2026-07-01' AS run_id, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS ingestion_timestamp
FROM feed_flat
