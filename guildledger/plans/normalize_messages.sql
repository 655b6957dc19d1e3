-- Speaker and text pairs; thread starters speak as their embed field.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM chat_messages),
k AS (SELECT *, coalesce(is_thread_starter AND starter_name IS NOT NULL, false) AS st FROM m)
SELECT message_id,
       CASE WHEN st THEN starter_name ELSE author_name END AS "user",
       CASE WHEN st THEN starter_value
            WHEN starts_with(content, '!gm') THEN 'Good Morning Chairman!'
            ELSE content END AS text
FROM k
WHERE CASE WHEN st THEN coalesce(starter_value, '') <> '' ELSE coalesce(content, '') <> '' END
