-- The stream gives the prompts of the whole table once it is closed.
SELECT * FROM @thread_reply_prompts@
