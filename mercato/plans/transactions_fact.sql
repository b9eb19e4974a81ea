-- Keyed payment transactions with converted amounts.
WITH t AS (SELECT order_id, unnest(transactions) AS t FROM shop_orders)
SELECT md5(CAST(t.transaction_id AS VARCHAR)) AS transaction_pk, t.transaction_id, order_id, t.refund_id, t.kind, t.status, t.currency,
       t.created_timestamp, t.amount, t.exchange_rate,
       CAST(round(t.amount * coalesce(t.exchange_rate, 1), 2) AS DECIMAL(18,2)) AS amount_converted
FROM t
