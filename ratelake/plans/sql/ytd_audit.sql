WITH expected AS ($ytd_metrics), stored AS ($ytd_metrics)
SELECT * FROM ($audit_of_ytd)
