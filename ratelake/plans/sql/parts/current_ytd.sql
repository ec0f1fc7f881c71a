SELECT * FROM ($ytd_metrics) QUALIFY rate_date = max(rate_date) OVER (PARTITION BY source_id)
