"""Reference SQL for queries whose result SQL can state, keyed by query name.

Each statement runs in DuckDB over the input tables registered as views under
their table names; tests compare the Spark results with it. The statements
live beside the code they check.
"""

from __future__ import annotations

from revscore.operators import products, quality, reviews, scoring_sql, stats
from revscore.sources import reviews as sources
from revscore.sources import wordlists

ORACLE_SQL: dict[str, str] = {
    "load_lexicon": wordlists.LOAD_LEXICON_SQL,
    "load_emoticons": wordlists.LOAD_EMOTICONS_SQL,
    "load_modifiers": wordlists.LOAD_MODIFIERS_SQL,
    "load_slang": wordlists.LOAD_SLANG_SQL,
    "load_negations": wordlists.LOAD_NEGATIONS_SQL,
    "word_list_rejects": wordlists.WORD_LIST_REJECTS_SQL,
    "read_review_table": sources.READ_REVIEW_TABLE_SQL,
    "read_products": sources.READ_PRODUCTS_SQL,
    "read_review_documents": sources.READ_REVIEW_DOCUMENTS_SQL,
    "scorable_reviews": reviews.SCORABLE_REVIEWS_SQL,
    "page_reviews": reviews.PAGE_REVIEWS_SQL,
    "late_reviews": reviews.LATE_REVIEWS_SQL,
    "join_reviews_products": products.JOIN_REVIEWS_PRODUCTS_SQL,
    "unreviewed_products": products.UNREVIEWED_PRODUCTS_SQL,
    "approx_top_products": stats.APPROX_TOP_PRODUCTS_SQL,
    "orphan_reviews": quality.ORPHAN_REVIEWS_SQL,
    "duplicate_documents": quality.DUPLICATE_DOCUMENTS_SQL,
    "score_reviews": scoring_sql.SCORE_REVIEWS_SQL,
    "rating_correlation": scoring_sql.RATING_CORRELATION_SQL,
    "product_scores": scoring_sql.PRODUCT_SCORES_SQL,
    "polarity_histogram": scoring_sql.POLARITY_HISTOGRAM_SQL,
    "star_score_disagreement": scoring_sql.STAR_SCORE_DISAGREEMENT_SQL,
    "sentence_scores": scoring_sql.SENTENCE_SCORES_SQL,
    "text_scores": scoring_sql.TEXT_SCORES_SQL,
    "title_scores": scoring_sql.TITLE_SCORES_SQL,
    "tokenize_sentences": scoring_sql.TOKENIZE_SENTENCES_SQL,
    "token_scores": scoring_sql.TOKEN_SCORES_SQL,
}
