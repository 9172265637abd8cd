-- Completed todos per user: users with at least one todo marked done.
SELECT user_id, count(*) AS n_done
FROM todos
WHERE completed
GROUP BY user_id
