-- Prompt text per article.
SELECT article_id, coalesce(title, '') AS title,
       CASE WHEN description IS NULL OR description = '' THEN coalesce(content, '') ELSE description END AS body,
       'TITLE' || chr(10) || coalesce(title, '') || chr(10) || chr(10) || 'TEXT' || chr(10) || (CASE WHEN description IS NULL OR description = '' THEN coalesce(content, '') ELSE description END) || chr(10) || chr(10) || 'Watched topics: migration, family memory and local archives.' || chr(10) || 'If the text above is about a watched topic, answer with a summary of two sentences; otherwise answer with only these words: Not relevant.' AS prompt
FROM articles
