SELECT m.product_id, m.isbn, m.product_title, m.author_name, m.price, m.format, m.division, m.imprint, a.asin
FROM product_metadata AS m JOIN asin_lookup AS a ON a.product_id = m.product_id
