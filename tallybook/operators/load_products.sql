SELECT * FROM pub_product
