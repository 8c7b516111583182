SELECT * FROM pub_vendor
