WITH RECURSIVE accounts AS (
    SELECT group_key, person_id, sum(amount) AS amount
    FROM $advances
    WHERE group_key <> ''
    GROUP BY ALL
),
links AS (
    SELECT DISTINCT a.group_key AS one, b.group_key AS other
    FROM accounts a JOIN accounts b USING (person_id)
),
reached AS (
    SELECT group_key, group_key AS origin FROM accounts
    UNION
    SELECT other, origin FROM reached JOIN links ON one = group_key AND origin < other
),
members AS (SELECT group_key, min(origin) AS network_key FROM reached GROUP BY group_key)
SELECT group_key, network_key, count(*) OVER network AS network_size,
       sum(sum(amount)) OVER network::DECIMAL(25, 2) AS network_amount
FROM members JOIN accounts USING (group_key)
GROUP BY group_key, network_key
WINDOW network AS (PARTITION BY network_key)
