WITH RECURSIVE links AS (
    SELECT DISTINCT a.account_no AS one, b.account_no AS other
    FROM account_names a
    JOIN account_names b ON a.name = b.name
), reached(account_no, origin) AS (
    SELECT account_no, account_no FROM account_names
    UNION
    SELECT other, origin FROM reached JOIN links ON one = account_no WHERE origin < other
), grouped AS (
    SELECT account_no, min(origin) AS group_account FROM reached GROUP BY account_no
), sizes AS (
    SELECT group_account, count(DISTINCT account_no) AS group_size,
           count(DISTINCT name) AS name_count
    FROM grouped
    JOIN account_names USING (account_no)
    GROUP BY group_account
)
SELECT * FROM grouped JOIN sizes USING (group_account)
