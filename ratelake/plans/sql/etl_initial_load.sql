WITH rates AS ($stream_payload_ingest)
SELECT * FROM ($ytd_of_rates)
