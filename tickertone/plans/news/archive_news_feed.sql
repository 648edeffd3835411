-- The first copy of each story in the two archives, scored.
-- uses: archive_matches, archive_texts as texts, text_scores
SELECT ticker, published_at, headline, source, source_id, sentiment
FROM archive_matches JOIN text_scores ON text = headline
QUALIFY row_number() OVER (PARTITION BY ticker, published_at, headline ORDER BY source <> 'wire', source_id) = 1
