-- The published tables and the labelled candidates of the five loads, in plain SQL.
-- Each *_labelled relation holds every candidate row (current versions for the
-- batched feeds) with the first rejection reason that applies, or NULL if accepted.
b_labelled AS (
  SELECT *,
    CASE
      WHEN cus_id IS NULL OR last_name IS NULL OR first_name IS NULL OR area_code IS NULL
        OR phone_num IS NULL OR balance IS NULL THEN 'missing'
      WHEN length(last_name) > 100 OR length(first_name) > 100 OR length(mid_clean) > 1
        OR length(area_code) > 3 OR length(phone_num) > 8 THEN 'too_long'
    END AS reason
  FROM (
    SELECT *, CASE WHEN trim(mid_initial) = '' OR mid_initial = 'NULL' THEN NULL ELSE mid_initial END AS mid_clean
    FROM buyer
  )
),
pub_buyer AS (
  SELECT cus_id, last_name, first_name, mid_clean AS mid_initial, area_code, phone_num, balance
  FROM b_labelled WHERE reason IS NULL
),
v_labelled AS (
  SELECT *,
    CASE
      WHEN vend_id IS NULL
        OR vend_name IS NULL OR trim(vend_name) = '' OR contact IS NULL OR trim(contact) = ''
        OR area_code IS NULL OR trim(area_code) = '' OR phone_num IS NULL OR trim(phone_num) = ''
        OR state IS NULL OR trim(state) = '' OR prev_order IS NULL OR trim(prev_order) = '' THEN 'missing'
      WHEN length(vend_name) > 100 OR length(contact) > 50 OR length(area_code) > 3
        OR length(phone_num) > 8 OR length(state) > 2 OR length(prev_order) > 1 THEN 'too_long'
    END AS reason
  FROM vendor
),
pub_vendor AS (
  SELECT vend_id, vend_name, contact, area_code, phone_num, state, prev_order
  FROM v_labelled WHERE reason IS NULL
),
p_parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(stocking_date,
      '^(Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday), (January|February|March|April|May|June|July|August|September|October|November|December) ([0-9]{1,2}), ([0-9]{4})$')
    THEN try_cast(
      regexp_extract(stocking_date, '([0-9]{4})$', 1) || '-' ||
      lpad(CAST(list_position(['January','February','March','April','May','June','July','August','September','October','November','December'],
        regexp_extract(stocking_date, ', ([A-Za-z]+) ', 1)) AS VARCHAR), 2, '0') || '-' ||
      lpad(regexp_extract(stocking_date, ' ([0-9]{1,2}), [0-9]{4}$', 1), 2, '0') AS DATE)
    END AS stocked,
    CASE WHEN regexp_matches(regexp_replace(trim(price), '^\$', ''), '^[0-9]{1,8}(\.[0-9]{1,2})?$')
      THEN CAST(regexp_replace(trim(price), '^\$', '') AS DECIMAL(10,2)) END AS list_price
  FROM product
),
p_labelled AS (
  SELECT p.*,
    CASE
      WHEN prod_code IS NULL OR descript IS NULL OR stocking_date IS NULL OR onhand_units IS NULL
        OR min_units IS NULL OR price IS NULL OR discount_rate IS NULL THEN 'missing'
      WHEN length(prod_code) > 8 OR length(descript) > 150 THEN 'too_long'
      WHEN stocked IS NULL THEN 'bad_date'
      WHEN list_price IS NULL THEN 'bad_number'
      WHEN vend_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pub_vendor v WHERE v.vend_id = p.vend_id) THEN 'unknown_parent'
    END AS reason
  FROM p_parsed p
),
pub_product AS (
  SELECT prod_code, descript, stocked AS stocking_date, onhand_units, min_units,
         list_price AS price, discount_rate, vend_id
  FROM p_labelled WHERE reason IS NULL
),
i_current AS (
  SELECT * FROM invoice
  QUALIFY row_number() OVER (PARTITION BY inv_number ORDER BY batch_ts DESC) = 1
),
i_labelled AS (
  SELECT i.*,
    CASE
      WHEN inv_number IS NULL OR cus_id IS NULL OR inv_date IS NULL THEN 'missing'
      WHEN parsed_date IS NULL THEN 'bad_date'
      WHEN NOT EXISTS (SELECT 1 FROM pub_buyer b WHERE b.cus_id = i.cus_id) THEN 'unknown_parent'
    END AS reason
  FROM (
    SELECT *,
      CASE WHEN regexp_matches(trim(inv_date), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_cast(
        split_part(trim(inv_date), '/', 3) || '-' || lpad(split_part(trim(inv_date), '/', 1), 2, '0') || '-' ||
        lpad(split_part(trim(inv_date), '/', 2), 2, '0') AS DATE) END AS parsed_date
    FROM i_current
  ) i
),
pub_invoice AS (
  SELECT inv_number, cus_id, parsed_date AS inv_date, batch_ts FROM i_labelled WHERE reason IS NULL
),
l_current AS (
  SELECT * FROM inv_line
  QUALIFY row_number() OVER (PARTITION BY inv_number, line_number ORDER BY batch_ts DESC) = 1
),
l_labelled AS (
  SELECT l.*,
    CASE
      WHEN prod_code IS NULL OR num_units IS NULL OR unit_price IS NULL THEN 'missing'
      WHEN NOT EXISTS (SELECT 1 FROM pub_invoice i WHERE i.inv_number = l.inv_number)
        OR NOT EXISTS (SELECT 1 FROM pub_product p WHERE p.prod_code = l.prod_code) THEN 'unknown_parent'
    END AS reason
  FROM l_current l
),
pub_inv_line AS (
  SELECT inv_number, line_number, prod_code, num_units, unit_price, batch_ts FROM l_labelled WHERE reason IS NULL
)
