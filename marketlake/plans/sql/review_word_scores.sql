WITH reviews AS (
  SELECT row_number() OVER () AS review, review_score,
         list_concat(regexp_extract_all(coalesce(review_comment_title, ''), '\p{L}+'),
                     regexp_extract_all(coalesce(review_comment_message, ''), '\p{L}+')) AS words
  FROM order_reviews WHERE review_score IS NOT NULL
),
held AS (SELECT DISTINCT review, review_score, lower(word) AS word FROM (SELECT review, review_score, unnest(words) AS word FROM reviews))
SELECT word, count(*) AS n_reviews, avg(review_score) AS avg_score FROM held GROUP BY word
