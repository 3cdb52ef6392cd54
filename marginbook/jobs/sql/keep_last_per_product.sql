SELECT *, count(*) OVER product AS entry_count, count(DISTINCT cost) OVER product AS distinct_costs
FROM cost_entries
WINDOW product AS (PARTITION BY product_id)
QUALIFY entry_no = max(entry_no) OVER product
