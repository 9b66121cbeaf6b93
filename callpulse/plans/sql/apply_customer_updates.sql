-- The customer table after its change feed; age group and signup date come from
-- one base row of the id (the first in (age_group, signup_date) order, NULLs first).
WITH u AS (SELECT DISTINCT * FROM customer_updates WHERE customer_id IS NOT NULL),
     latest AS (
       SELECT * FROM (
         SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) AS rn FROM u)
       WHERE rn = 1),
     fixed AS (
       SELECT customer_id,
              first(age_group ORDER BY age_group NULLS FIRST, signup_date NULLS FIRST) AS age_group,
              first(signup_date ORDER BY age_group NULLS FIRST, signup_date NULLS FIRST) AS signup_date
       FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, customer_name, email, age_group, region, loyalty_tier, signup_date FROM customers
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM latest)
UNION ALL
SELECT l.customer_id, l.customer_name, l.email, f.age_group, l.region, l.loyalty_tier, f.signup_date
FROM latest l LEFT JOIN fixed f ON l.customer_id = f.customer_id
WHERE l.op IN ('insert', 'update')
