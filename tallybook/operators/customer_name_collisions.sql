SELECT cus_id, group_id, group_size FROM (
  SELECT cus_id,
         MIN(cus_id) OVER (PARTITION BY lower(strip_accents(trim(first_name))), lower(strip_accents(trim(last_name)))) AS group_id,
         COUNT(*) OVER (PARTITION BY lower(strip_accents(trim(first_name))), lower(strip_accents(trim(last_name)))) AS group_size
  FROM pub_buyer
) WHERE group_size >= 2
