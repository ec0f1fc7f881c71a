-- Every rate with each way through a third currency, and the gap between the two in millionths of a percent.
WITH stored AS ($stored_units)
SELECT direct.*, outward.quote_currency AS via, outward.units * onward.units AS product,
       (2 * abs(direct.units * 100000000 - product) + direct.units) // (2 * direct.units) AS gap
FROM stored AS direct
JOIN stored AS outward USING (source_id, rate_date, base_currency)
JOIN stored AS onward
  ON onward.source_id = direct.source_id AND onward.rate_date = direct.rate_date
 AND onward.base_currency = outward.quote_currency AND onward.quote_currency = direct.quote_currency
