-- Stored scores with raw labels mapped by model family.
SELECT article_url, scored_at, model_name, sentiment_label AS raw_label,
       coalesce(CASE WHEN model_name = 'duo-sentiment-v1'
                     THEN CASE sentiment_label WHEN 'LABEL_0' THEN 'NEGATIVE' WHEN 'LABEL_1' THEN 'POSITIVE' END
                     ELSE CASE sentiment_label WHEN 'LABEL_0' THEN 'NEGATIVE' WHEN 'LABEL_1' THEN 'NEUTRAL'
                                               WHEN 'LABEL_2' THEN 'POSITIVE' END END,
                upper(sentiment_label)) AS sentiment_label,
       sentiment_score
FROM sentiment_scores
