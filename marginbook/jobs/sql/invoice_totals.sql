SELECT txn_no, count(*) AS line_count, coalesce(sum(sales_amount), 0)::DOUBLE AS invoice_total,
       if(count(sales_amount) = count(*), sum(sales_amount), NULL)::DOUBLE AS strict_total
FROM exact_report_lines
GROUP BY txn_no
