-- Raw product versions without a cost, beside the substituted 0.
SELECT prd_id, prd_key, prd_cost, CAST(0 AS INTEGER) AS cost_filled FROM crm_prd_info WHERE prd_cost IS NULL
