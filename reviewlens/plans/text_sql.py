"""DuckDB SQL equivalents of the ``text`` jobs."""

from reviewlens.plans.inputs_sql import CLEAN, TERMS, CORPUS_TERMS

TOKENIZE = f"""
WITH {TERMS}
SELECT review_id, (generate_subscripts(tokens, 1) - 1)::INT AS pos, unnest(tokens) AS token FROM docs
"""

REMOVE_STOP_WORDS = f"""
WITH {TERMS},
filtered AS (
    SELECT review_id, tokens, [token FOR token IN tokens IF NOT list_contains(stop_list, token)] AS kept
    FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list FROM docs)
)
SELECT review_id, len(tokens)::INT AS token_count, len(kept)::INT AS kept_count,
    coalesce(array_to_string(kept, ' '), '') AS filtered_text
FROM filtered
"""

VOCABULARY = f"WITH {TERMS} SELECT term_index, term, total_count FROM vocabulary"

IDF_WEIGHTS = f"WITH {TERMS} SELECT term, doc_freq, idf FROM vocabulary"

TERM_COUNTS = f"""
WITH {TERMS}
SELECT review_id, term_index, term, term_count::INT AS term_count FROM doc_terms JOIN vocabulary USING (term)
"""

TFIDF = f"""
WITH {TERMS}
SELECT review_id, term, term_count * idf AS tfidf FROM doc_terms JOIN vocabulary USING (term)
"""

ASSEMBLE_FEATURES = f"""
WITH {CLEAN}, corpus AS (FROM clean WHERE text <> ''), {CORPUS_TERMS},
entries AS (
    SELECT review_id, term_index AS feature_index, term_count * idf AS feature_value
    FROM doc_terms JOIN vocabulary USING (term)
    UNION ALL
    SELECT review_id, (SELECT count(*) FROM vocabulary)::INT + unnest([0, 1, 2]),
        unnest([rating, text_length, word_count])
    FROM docs
)
SELECT * FROM entries WHERE feature_value <> 0
"""

TOP_IDF_TERMS = f"""
WITH {TERMS}
SELECT (row_number() OVER (ORDER BY doc_freq, term_index))::INT AS rank, term, doc_freq, idf
FROM vocabulary QUALIFY rank <= 20
"""

_COHORT = "unnest(['all', CASE WHEN is_helpful = 1 THEN 'helpful' ELSE 'unhelpful' END]) AS cohort"

KEYWORD_ANALYSIS = f"""
WITH {TERMS},
sizes AS (SELECT cohort, count(*) AS size FROM (SELECT {_COHORT} FROM docs) GROUP BY cohort),
vocabularies AS (
    SELECT cohort, term, count(*) AS doc_freq,
        row_number() OVER (PARTITION BY cohort ORDER BY sum(term_count) DESC, term) AS place
    FROM (SELECT *, {_COHORT} FROM doc_terms) GROUP BY cohort, term QUALIFY place <= 5000
)
SELECT cohort, (row_number() OVER (PARTITION BY cohort ORDER BY doc_freq, place))::INT AS rank, term, doc_freq,
    ln((size + 1) / (doc_freq + 1)) AS idf
FROM vocabularies JOIN sizes USING (cohort)
QUALIFY rank <= CASE cohort WHEN 'all' THEN 30 ELSE 20 END
"""

TERM_HELPFULNESS_LIFT = f"""
WITH {TERMS},
counted AS (
    SELECT term, count(*) FILTER (is_helpful = 1) AS h, count(*) FILTER (is_helpful = 0) AS u,
        (SELECT count(*) FROM docs WHERE is_helpful = 1) AS all_h,
        (SELECT count(*) FROM docs WHERE is_helpful = 0) AS all_u
    FROM doc_terms JOIN vocabulary USING (term) GROUP BY term
)
SELECT term, h AS helpful_docs, u AS unhelpful_docs,
    (h / (h + u)) / (nullif(all_h, 0) / (all_h + all_u)) AS lift,
    ln((all_u + 1) / (u + 1)) - ln((all_h + 1) / (h + 1)) AS idf_gap
FROM counted
"""

PRODUCT_KEYWORDS = f"""
WITH {TERMS},
weighted AS (
    SELECT parent_asin, term, sum(term_count) * idf AS weight
    FROM doc_terms JOIN vocabulary USING (term)
    WHERE parent_asin IS NOT NULL AND term <> '' GROUP BY parent_asin, term, idf
)
SELECT parent_asin, (row_number() OVER (PARTITION BY parent_asin ORDER BY weight DESC, term))::INT AS rank,
    term, weight
FROM weighted QUALIFY rank <= 5
"""

YEARLY_KEYWORDS = f"""
WITH {CLEAN}, corpus AS (FROM clean WHERE review_year >= 2013), {CORPUS_TERMS},
shares AS (SELECT review_year, count(*) / sum(count(*)) OVER () AS year_share FROM docs GROUP BY review_year),
candidates AS (
    SELECT review_year, term, count(*) AS year_docs, doc_freq AS all_docs
    FROM doc_terms JOIN vocabulary USING (term) WHERE term <> '' GROUP BY ALL HAVING count(*) >= 5
)
SELECT review_year,
    (row_number() OVER (PARTITION BY review_year ORDER BY year_docs / all_docs DESC, year_docs DESC, term))::INT
        AS rank,
    term, year_docs, all_docs, year_docs / all_docs / year_share AS lift
FROM candidates JOIN shares USING (review_year) QUALIFY rank <= 10
"""
