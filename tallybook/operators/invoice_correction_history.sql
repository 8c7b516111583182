SELECT inv_number, versions, first_batch_ts, last_batch_ts,
       first_cus IS DISTINCT FROM last_cus AS cus_id_changed,
       first_date IS DISTINCT FROM last_date AS inv_date_changed
FROM (
  SELECT inv_number, COUNT(DISTINCT batch_ts) AS versions, MIN(batch_ts) AS first_batch_ts, MAX(batch_ts) AS last_batch_ts,
         arg_min_null(cus_id, batch_ts) AS first_cus, arg_max_null(cus_id, batch_ts) AS last_cus,
         arg_min_null(inv_date, batch_ts) AS first_date, arg_max_null(inv_date, batch_ts) AS last_date
  FROM invoice GROUP BY inv_number
) WHERE versions >= 2
