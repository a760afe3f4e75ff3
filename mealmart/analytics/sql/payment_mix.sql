SELECT customer_id,
       count(*) AS payments_count,
       round(count(*) FILTER (paid_by = 'card') * 100000 // count(*) * 0.00001, 4)::DECIMAL(5, 4) AS pm_card_share,
       round(count(*) FILTER (paid_by = 'wallet') * 100000 // count(*) * 0.00001, 4)::DECIMAL(5, 4) AS pm_wallet_share,
       round(count(*) FILTER (paid_by = 'cash') * 100000 // count(*) * 0.00001, 4)::DECIMAL(5, 4) AS pm_cash_share
FROM {{customer_payments}}
GROUP BY ALL
