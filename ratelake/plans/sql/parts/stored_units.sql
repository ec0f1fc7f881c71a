-- The daily fact with each rate also as whole units of 1e-8.
SELECT *, (exchange_rate::DECIMAL(38, 8) * 100000000)::HUGEINT AS units FROM daily_rates
