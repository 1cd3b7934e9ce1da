-- Per monthly cohort of first-time buyers, active customers in each later month.
WITH a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM @star_sales@ WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), c AS (
  SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id
), s AS (
  SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month
)
SELECT c.cohort_month,
       CAST((year(a.month) * 12 + month(a.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS month_offset,
       any_value(s.cohort_size) AS cohort_size, count(*) AS active_customers
FROM a JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY 1, 2
