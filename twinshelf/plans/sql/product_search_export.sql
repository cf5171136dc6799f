SELECT * FROM product_search
