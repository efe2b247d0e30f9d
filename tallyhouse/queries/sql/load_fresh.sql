WITH $offer
SELECT table_name, stored.n AS rows_before, offer.n AS rows_offered, IF(sound, offer.n, stored.n) AS rows_after,
       IF(sound, offer.amount, stored.amount) AS amount_after, sound AS committed
FROM offer JOIN ($stored_sizes) stored USING (table_name)
