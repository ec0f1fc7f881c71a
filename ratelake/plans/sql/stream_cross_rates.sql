$cross_rates
