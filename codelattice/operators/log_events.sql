-- The usable messages of the four topics, repeated rows once.
SELECT DISTINCT * FROM ({{operators/decoded_deliveries.sql}}) WHERE problem IS NULL
