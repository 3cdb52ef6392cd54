WITH accounts AS (
    SELECT account_no, sum(line_income) AS income
    FROM sales_ledger
    WHERE account_no IS NOT NULL
    GROUP BY account_no
    HAVING sum(line_income) > 0.005
), shares AS (
    SELECT *, row_number() OVER ranking AS rank_no,
           sum(income) OVER ranking / sum(income) OVER () AS cumulative_share,
           (sum(income) OVER ranking - income) / sum(income) OVER () AS share_before
    FROM accounts
    WINDOW ranking AS (ORDER BY round(income, 2) DESC, account_no)
)
SELECT * EXCLUDE (share_before),
       CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END
           AS abc_class
FROM shares
