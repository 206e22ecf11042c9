-- Checks of each valid known contract pin, and one failing row per invalid or unknown pin.
WITH pins AS (
  SELECT dataset, pin, strpos(pin, '@') > 0 AS has_at,
         CASE WHEN strpos(pin, '@') > 0 THEN regexp_extract(pin, '^(.*)@[^@]*$', 1) END AS contract,
         CASE WHEN strpos(pin, '@') > 0 THEN regexp_extract(pin, '@([^@]*)$', 1) END AS version
  FROM contract_pins
), judged AS (
  SELECT *, coalesce(has_at AND contract <> '' AND version <> '' AND contract = dataset, false) AS valid,
         (contract, version) IN (('orders', '1.0'), ('customers', '1.0')) AS known
  FROM pins
), results(contract, version, check_name, failures) AS (
  SELECT 'orders', '1.0', 'o_orderkey not_null', count(*) FILTER (WHERE o_orderkey IS NULL) FROM orders
  UNION ALL SELECT 'orders', '1.0', 'o_orderkey unique', coalesce(sum(n), 0) FROM
    (SELECT count(*) AS n FROM orders WHERE o_orderkey IS NOT NULL GROUP BY o_orderkey HAVING count(*) > 1)
  UNION ALL SELECT 'orders', '1.0', 'o_custkey not_null', count(*) FILTER (WHERE o_custkey IS NULL) FROM orders
  UNION ALL SELECT 'orders', '1.0', 'o_custkey references', count(*) FROM orders o
    WHERE o_custkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer c WHERE c.c_custkey = o.o_custkey)
  UNION ALL SELECT 'customers', '1.0', 'c_custkey not_null', count(*) FILTER (WHERE c_custkey IS NULL) FROM customer
  UNION ALL SELECT 'customers', '1.0', 'c_custkey unique', coalesce(sum(n), 0) FROM
    (SELECT count(*) AS n FROM customer WHERE c_custkey IS NOT NULL GROUP BY c_custkey HAVING count(*) > 1)
)
SELECT j.dataset, j.contract, j.version, r.check_name, CAST(r.failures AS BIGINT) AS failures, r.failures = 0 AS passed
FROM judged j JOIN results r ON r.contract = j.contract AND r.version = j.version
WHERE j.valid AND j.known
UNION ALL
SELECT dataset, contract, version, CASE WHEN NOT valid THEN 'pin' ELSE 'contract' END, CAST(NULL AS BIGINT), false
FROM judged WHERE NOT valid OR NOT coalesce(known, false)
