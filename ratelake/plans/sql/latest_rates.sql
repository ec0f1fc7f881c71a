SELECT * FROM ($labelled_rates) QUALIFY rate_date = max(rate_date) OVER (PARTITION BY source_id, currency_pair)
