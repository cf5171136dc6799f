SELECT * FROM listed_prices WHERE abs(price_difference) > 50
