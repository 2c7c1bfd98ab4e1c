"""DuckDB SQL reference queries for the ``models`` jobs that use the saved model."""

from reviewlens.plans.inputs_sql import TERMS

_SCORED = f"""{TERMS},
effects AS (
    SELECT doc_no, sum(term_count * idf * coefficient ORDER BY term) AS effect
    FROM doc_terms JOIN saved_model ON feature = term GROUP BY doc_no
),
margins AS (
    SELECT *, coalesce(effect, 0)
        + coalesce((SELECT coefficient FROM saved_model WHERE feature = 'INTERCEPT'), 0) AS margin
    FROM docs LEFT JOIN effects USING (doc_no)
),
scored AS (SELECT *, 1 / (1 + exp(-margin)) AS probability FROM margins)"""

SCORE_WITH_SAVED_MODEL = f"""
WITH {_SCORED}
SELECT review_id, margin, probability, (probability > 0.5)::INT AS prediction FROM scored
"""

EXPLAIN_SCORES = f"""
WITH {_SCORED},
contributions AS (
    SELECT DISTINCT scored.review_id, term, term_count::INT AS occurrences,
        term_count * idf * coefficient AS contribution, probability
    FROM doc_terms JOIN saved_model ON feature = term JOIN scored USING (doc_no)
)
SELECT review_id, if(contribution > 0, 'raises', 'lowers') AS direction,
    (row_number() OVER (PARTITION BY review_id, direction ORDER BY round(abs(contribution), 9) DESC, term))::INT
        AS rank,
    term, occurrences, contribution, probability
FROM contributions WHERE contribution <> 0 QUALIFY rank <= 3
"""

PROMISING_UNVOTED_REVIEWS = f"""
WITH {_SCORED},
unvoted AS (
    SELECT DISTINCT parent_asin, review_id, margin, probability
    FROM scored WHERE text <> '' AND parent_asin IS NOT NULL AND helpful_vote < 1
)
SELECT parent_asin,
    (row_number() OVER (PARTITION BY parent_asin ORDER BY round(margin, 6) DESC, review_id))::INT AS rank,
    review_id, probability
FROM unvoted QUALIFY rank <= 3
"""

MODEL_TERM_COVERAGE = f"""
WITH {TERMS},
counted AS (
    SELECT doc_no, sum(term_count) AS terms, sum(term_count) FILTER (feature IS NOT NULL) AS known
    FROM doc_terms LEFT JOIN saved_model ON feature = term GROUP BY doc_no
)
SELECT review_year, count(*) AS review_count, coalesce(sum(terms), 0)::BIGINT AS term_count,
    coalesce(sum(known), 0) / sum(terms) AS known_term_share, avg((known IS NULL)::INT) AS unknown_review_share
FROM docs LEFT JOIN counted USING (doc_no) GROUP BY review_year
"""
