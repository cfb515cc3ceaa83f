-- uses: edges, seeds
SELECT s.seed, e.child_id AS concept_id FROM seeds s JOIN edges e ON e.parent_id = s.seed
UNION
SELECT r.seed, e.child_id FROM reach r JOIN edges e ON e.parent_id = r.concept_id
