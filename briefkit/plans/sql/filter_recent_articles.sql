-- English articles published in the 24 hours before 2024-06-30 12:00 UTC.
SELECT article_id, published_at FROM articles
WHERE language = 'en' AND published_at BETWEEN TIMESTAMPTZ '2024-06-29 12:00:00+00' AND TIMESTAMPTZ '2024-06-30 12:00:00+00'
