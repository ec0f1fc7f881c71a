SELECT * FROM ($ytd_metrics) WHERE rate_date >= '2024-12-16'
