-- The sales with a clean currency code, and the amount in cents.
SELECT *, upper(trim(local_currency, ' ')) AS currency, (amount_local_currency::DECIMAL(38, 2) * 100)::HUGEINT AS cents
FROM local_sales
