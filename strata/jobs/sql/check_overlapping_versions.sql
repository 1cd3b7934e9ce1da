-- Raw product versions whose source end is before the start, missing, or past the next start.
WITH v AS (
  SELECT prd_id, prd_key, prd_start_dt, prd_end_dt,
         lead(prd_start_dt) OVER w AS next_start_dt,
         lead(1) OVER w IS NOT NULL AS has_next
  FROM crm_prd_info
  WINDOW w AS (PARTITION BY upper(rtrim(prd_key, ' ')) ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST)
), p AS (
  SELECT prd_id, prd_key, prd_start_dt, prd_end_dt, next_start_dt,
         CASE WHEN prd_end_dt < prd_start_dt THEN 'end_before_start'
              WHEN has_next AND prd_end_dt IS NULL THEN 'open_but_superseded'
              WHEN has_next AND prd_end_dt >= next_start_dt THEN 'overlaps_next' END AS problem
  FROM v
)
SELECT * FROM p WHERE problem IS NOT NULL
