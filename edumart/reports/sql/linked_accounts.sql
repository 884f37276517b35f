WITH RECURSIVE addresses AS (
    SELECT DISTINCT user_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM (SELECT user_id, email FROM users UNION ALL SELECT user_id, email FROM user_updates)
    WHERE user_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.user_id AS member, b.user_id AS linked
    FROM addresses a JOIN addresses b USING (address)
    WHERE address NOT IN ('', 'none@unknown.invalid')
), reach (user_id, member) AS (
    SELECT user_id, user_id FROM addresses
    UNION
    SELECT user_id, linked FROM reach JOIN links USING (member)
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id
