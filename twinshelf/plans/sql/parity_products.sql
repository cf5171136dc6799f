SELECT * EXCLUDE (price_position) FROM listed_prices WHERE price_position = 'Price Parity'
