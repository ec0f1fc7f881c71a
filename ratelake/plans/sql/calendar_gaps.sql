SELECT source_id, base_currency, quote_currency, check_date, 0::BIGINT AS records_found,
       dayname(check_date) AS day_of_week
FROM ($pair_coverage) JOIN ($date_spine) USING (source_id)
ANTI JOIN (SELECT *, rate_date AS check_date FROM daily_rates)
    USING (source_id, base_currency, quote_currency, check_date)
