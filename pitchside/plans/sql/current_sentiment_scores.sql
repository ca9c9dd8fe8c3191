-- One current score per article url, newest scoring wins, label normalised.
SELECT article_url,
       coalesce(CASE WHEN model_name = 'duo-sentiment-v1'
                     THEN CASE sentiment_label WHEN 'LABEL_0' THEN 'NEGATIVE' WHEN 'LABEL_1' THEN 'POSITIVE' END
                     ELSE CASE sentiment_label WHEN 'LABEL_0' THEN 'NEGATIVE' WHEN 'LABEL_1' THEN 'NEUTRAL'
                                               WHEN 'LABEL_2' THEN 'POSITIVE' END END,
                upper(sentiment_label)) AS sentiment_label,
       sentiment_score, model_name, scored_at
FROM sentiment_scores
QUALIFY row_number() OVER (PARTITION BY article_url ORDER BY scored_at DESC) = 1
