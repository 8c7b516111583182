WITH RECURSIVE b AS (SELECT DISTINCT inv_number, prod_code FROM pub_inv_line),
e AS (
  SELECT x.prod_code AS a, y.prod_code AS b
  FROM b x JOIN b y ON x.inv_number = y.inv_number AND x.prod_code < y.prod_code
  GROUP BY 1, 2 HAVING COUNT(*) >= 3
),
adj AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(node, other) AS (
  SELECT DISTINCT prod_code, prod_code FROM b
  UNION
  SELECT r.node, adj.b FROM reach r JOIN adj ON adj.a = r.other
)
SELECT node AS prod_code, MIN(other) AS component FROM reach GROUP BY node
