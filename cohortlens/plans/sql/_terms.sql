SELECT concept_id,
       min(term) FILTER (WHERE term_kind = 'preferred') AS preferred,
       min(term) FILTER (WHERE term_kind = 'fallback') AS fallback,
       count(DISTINCT term) FILTER (WHERE term_kind = 'fallback') AS fallbacks
FROM concept_terms GROUP BY concept_id
