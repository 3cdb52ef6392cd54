SELECT * REPLACE (quantity::DOUBLE AS quantity, sales_amount::DOUBLE AS sales_amount,
                  sales_returns::DOUBLE AS sales_returns)
FROM exact_flat_lines
