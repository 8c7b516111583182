SELECT table_name, reason, COUNT(*) AS rows FROM (
  SELECT 'buyer' AS table_name, reason FROM b_labelled
  UNION ALL SELECT 'vendor', reason FROM v_labelled
  UNION ALL SELECT 'product', reason FROM p_labelled
  UNION ALL SELECT 'invoice', reason FROM i_labelled
  UNION ALL SELECT 'inv_line', reason FROM l_labelled
) WHERE reason IS NOT NULL
GROUP BY table_name, reason
