SELECT * FROM pub_buyer
