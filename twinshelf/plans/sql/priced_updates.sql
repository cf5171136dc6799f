SELECT DISTINCT u.*, price_numeric FROM listing_updates u LEFT JOIN price_values USING (price)
