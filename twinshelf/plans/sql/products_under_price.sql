SELECT DISTINCT left_id, left_name, left_price FROM matches_capped WHERE left_price < 500
