TRY_CAST((200000000 * cents + sign(cents) * units) // (2 * units) * 0.01 AS DECIMAL(18, 2))
