-- Articles per normalised label over current scores, with mean confidence.
WITH cur AS (
    SELECT coalesce(CASE WHEN model_name = 'duo-sentiment-v1'
                         THEN CASE sentiment_label WHEN 'LABEL_0' THEN 'NEGATIVE' WHEN 'LABEL_1' THEN 'POSITIVE' END
                         ELSE CASE sentiment_label WHEN 'LABEL_0' THEN 'NEGATIVE' WHEN 'LABEL_1' THEN 'NEUTRAL'
                                                   WHEN 'LABEL_2' THEN 'POSITIVE' END END,
                    upper(sentiment_label)) AS sentiment_label, sentiment_score
    FROM sentiment_scores
    QUALIFY row_number() OVER (PARTITION BY article_url ORDER BY scored_at DESC) = 1
)
SELECT sentiment_label, count(*) AS articles, CAST(sum(count(*)) OVER () AS BIGINT) AS total,
       round_even(avg(sentiment_score), 4) AS mean_score
FROM cur GROUP BY sentiment_label
