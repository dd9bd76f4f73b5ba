-- Prompt texts cut to 512 characters and whether they were cut.
SELECT prompt_id, substr(text, 1, 512) AS text, length(text) > 512 AS truncated FROM prompts
