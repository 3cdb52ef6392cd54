-- Two names are one edit apart if they are equal around a gap of at most one character in each.
WITH names AS (
    SELECT name, count(*) AS accounts FROM account_names WHERE name IS NOT NULL GROUP BY name
), gaps AS (
    SELECT name, accounts, substr(name, 1, place - 1) AS head,
           substr(name, place + unnest([0, 1])) AS tail
    FROM (SELECT *, unnest(generate_series(1, length(name) + 1)) AS place FROM names)
)
SELECT DISTINCT a.name AS name_a, b.name AS name_b, a.accounts AS accounts_a,
       b.accounts AS accounts_b
FROM gaps a
JOIN gaps b ON a.head = b.head AND a.tail = b.tail AND a.name < b.name
