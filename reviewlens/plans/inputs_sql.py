"""Common table expressions and SQL fragments shared by the DuckDB reference queries."""

_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"

LENGTH_BIN = """CASE WHEN length(text) < 50 THEN 'very_short' WHEN length(text) < 150 THEN 'short'
        WHEN length(text) < 300 THEN 'medium' WHEN length(text) < 500 THEN 'long'
        WHEN length(text) < 1000 THEN 'very_long' WHEN length(text) >= 1000 THEN 'extremely_long' END"""

# Check for NaN explicitly: DuckDB can optimise away a range filter based on Parquet statistics, which omit NaN.
IS_VALID_RATING = "(rating BETWEEN 1 AND 5 AND NOT isnan(rating))"

HELPFULNESS_AGGREGATES = (
    "avg(is_helpful) AS helpful_rate, avg(helpful_vote) AS avg_helpful_votes"
)

CLEAN = f"""clean AS (
    SELECT * REPLACE (coalesce(helpful_vote, 0) AS helpful_vote),
        (coalesce(helpful_vote, 0) >= 1)::INT AS is_helpful,
        epoch_ms(timestamp)::DATE AS review_date,
        year(epoch_ms(timestamp))::INT AS review_year,
        month(epoch_ms(timestamp))::INT AS review_month,
        strftime(epoch_ms(timestamp), '%Y-%m') AS year_month,
        length(text)::INT AS text_length,
        {LENGTH_BIN} AS text_length_bin,
        (1 + len(regexp_extract_all(text, '{_WHITESPACE_PATTERN}+')))::INT AS word_count,
        CASE WHEN len(images) > 0 THEN 'With Photos' ELSE 'Text Only' END AS has_images,
        CASE WHEN verified_purchase THEN 'Verified' ELSE 'Unverified' END AS purchase_type
    FROM reviews WHERE text IS NOT NULL AND rating IS NOT NULL
)"""

CATALOGUE = """catalogue AS (
    SELECT *, TRY_CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) AS price_numeric FROM products
)"""

PRICED_PAIRS = f"""{CLEAN}, {CATALOGUE},
pairs AS (
    SELECT review_id, parent_asin, is_helpful, helpful_vote, price_numeric, main_category
    FROM clean JOIN catalogue USING (parent_asin) WHERE price_numeric IS NOT NULL
)"""

# Requires a preceding CTE named corpus; assigns each of its rows a unique doc_no.
CORPUS_TERMS = f"""docs AS MATERIALIZED (
    SELECT *, row_number() OVER () AS doc_no,
        CASE WHEN regexp_full_match(text, '{_WHITESPACE_PATTERN}+') THEN []
            ELSE string_split_regex(regexp_replace(lower(text), '{_WHITESPACE_PATTERN}+$', ''), '{_WHITESPACE_PATTERN}')
        END AS tokens
    FROM corpus
),
doc_terms AS (
    SELECT doc_no, review_id, parent_asin, review_year, is_helpful, term, count(*) AS term_count
    FROM (SELECT *, unnest(tokens) AS term FROM docs)
    WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY ALL
),
vocabulary AS (
    SELECT term, sum(term_count)::BIGINT AS total_count, count(*) AS doc_freq,
        ln(((SELECT count(*) FROM docs) + 1) / (count(*) + 1)) AS idf,
        (row_number() OVER (ORDER BY sum(term_count) DESC, term) - 1)::INT AS term_index
    FROM doc_terms GROUP BY term QUALIFY term_index < 5000
)"""

TERMS = f"{CLEAN}, corpus AS (FROM clean), {CORPUS_TERMS}"

SCORES = """scores AS (
    SELECT *, (coalesce(audit_votes, 0) >= 1)::INT AS label
    FROM score_log WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability)
)"""

CONFUSION_AGGREGATES = """count(*) FILTER (label = 1 AND probability > 0.5) AS tp,
    count(*) FILTER (label = 0 AND probability <= 0.5) AS tn,
    count(*) FILTER (label = 0 AND probability > 0.5) AS fp,
    count(*) FILTER (label = 1 AND probability <= 0.5) AS fn"""
