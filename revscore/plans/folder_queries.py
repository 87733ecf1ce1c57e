"""Every query as a function of ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<table>.parquet`` (see
:mod:`revscore.catalog`). Each function reads what it needs, runs the
library's operators and returns a DataFrame; jobs that write tables write
them under the session's shared work folder (:mod:`revscore.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscore import catalog
from revscore.operators import products as P
from revscore.operators import (market, profile, quality, reviews as R, running, stats, topics,
                                vocabulary)
from revscore.operators.leanings import adjusted_scores
from revscore.operators.learning import labelled_reviews, predict_stars, train_star_model
from revscore.operators.scoring import Scorer, prepare_reviews, score_reviews as _score, segments
from revscore.plans import jobs
from revscore.session import job_location
from revscore.sources import wordlists as WL
from revscore.sources.reviews import (
    conform_reviews,
    distinct_documents,
    read_products as _read_products,
    read_review_documents as _read_docs,
)

# Target number of complete (stars, polarity) pairs for the sampled correlation.
SAMPLED_PAIRS = 20_000


def _t(spark, d, name):
    return catalog.table(spark, d, name)


def _words(spark, d):
    return catalog.word_lists(spark, d)


def _scored(spark, d) -> DataFrame:
    return _score(_t(spark, d, "reviews"), _words(spark, d))


def _scored_documents(spark, d, *columns) -> DataFrame:
    """Distinct review documents: ``_id``, the columns given and ``score``."""
    return _score(_t(spark, d, "review_docs"), _words(spark, d), "_id", "reviewText", "summary", "score",
                  columns=["_id", *columns], copies=True)


# Sources and word lists -----------------------------------------------------

def read_review_table(spark: SparkSession, d: str) -> DataFrame:
    return conform_reviews(_t(spark, d, "reviews"))


def read_review_documents(spark: SparkSession, d: str) -> DataFrame:
    return _read_docs(_t(spark, d, "review_docs"))


def read_products(spark: SparkSession, d: str) -> DataFrame:
    return _read_products(_t(spark, d, "product_docs"))


def load_lexicon(spark: SparkSession, d: str) -> DataFrame:
    return WL.load_valences(_t(spark, d, "lexicon_lines"))


def load_emoticons(spark: SparkSession, d: str) -> DataFrame:
    return WL.load_valences(_t(spark, d, "emoticon_lines"))


def load_modifiers(spark: SparkSession, d: str) -> DataFrame:
    return WL.load_modifiers(_t(spark, d, "modifier_lines"))


def load_slang(spark: SparkSession, d: str) -> DataFrame:
    return WL.load_slang(_t(spark, d, "slang_lines"))


def load_negations(spark: SparkSession, d: str) -> DataFrame:
    return WL.load_negations(_t(spark, d, "negation_lines"))


def word_list_rejects(spark: SparkSession, d: str) -> DataFrame:
    return WL.word_list_rejects(*(_t(spark, d, n) for n in catalog.WORD_LIST_TABLES))


# Filters, samples, pages -----------------------------------------------------

def _side_table(spark, df, job, d):
    """Write ``df`` as a committed side table of ``job`` and return it as stored."""
    from revscore.sources.sinks import write_once
    return write_once(df, job_location(spark, job))


def scorable_reviews(spark: SparkSession, d: str) -> DataFrame:
    """Scorable flag and reason for every review; unscorable ones go to a quarantine table."""
    reviews = _t(spark, d, "reviews")
    reason = R.unscorable_reason(F.col("review_text"), F.col("title"))
    _side_table(spark, reviews.withColumn("reason", reason).filter(F.col("reason").isNotNull()),
                "scorable_reviews_quarantine", d)
    return R.scorable_reviews(reviews)


def sample_reviews(spark: SparkSession, d: str) -> DataFrame:
    return R.sample_reviews(_t(spark, d, "reviews"), 0.01, 42)


def page_reviews(spark: SparkSession, d: str) -> DataFrame:
    return R.page_reviews(_t(spark, d, "reviews"), 2000, 0)


# Text and scores ---------------------------------------------------------------

def _scorer_input(spark, d, fields=("text", "title")):
    sc = Scorer(_words(spark, d))
    prepared = prepare_reviews(_t(spark, d, "reviews"))
    return sc, sc.segments(prepared, fields)


def split_sentences(spark: SparkSession, d: str) -> DataFrame:
    seg = segments(prepare_reviews(_t(spark, d, "reviews"), partition=False), ("text",))
    return seg.select("id", "sent_pos", F.col("tok_str").alias("sentence"), "n_sentences")


def tokenize_sentences(spark: SparkSession, d: str) -> DataFrame:
    sc, seg = _scorer_input(spark, d)
    toks = sc.tokens(seg)
    from pyspark.sql import Window
    w = Window.partitionBy("id", "field", "sent_pos").orderBy("piece_pos", "tok_in_piece", "sub_pos")
    return toks.select("id", "field", "sent_pos", (F.row_number().over(w) - 1).alias("tok_pos"),
                       "token", "masked")


def token_scores(spark: SparkSession, d: str) -> DataFrame:
    sc, seg = _scorer_input(spark, d)
    return sc.token_scores(seg).select("id", "field", "sent_pos", "tok_pos", "token",
                                       "token_lower", "valence")


def sentence_scores(spark: SparkSession, d: str) -> DataFrame:
    sc, seg = _scorer_input(spark, d)
    return sc.sentence_scores(seg, all_sentences=True).select(
        "id", "field", "sent_pos", "valence_sum", "emphasis", "compound")


def _field_scores(spark, d, field):
    sc, seg = _scorer_input(spark, d, (field,))
    sums = sc.sentence_scores(seg, all_sentences=True)
    return sums.groupBy("id").agg((F.sum("compound") / F.max("n_sentences")).alias(f"{field}_score"))


def text_scores(spark: SparkSession, d: str) -> DataFrame:
    return _field_scores(spark, d, "text")


def title_scores(spark: SparkSession, d: str) -> DataFrame:
    return _field_scores(spark, d, "title")


def score_reviews(spark: SparkSession, d: str) -> DataFrame:
    return _scored(spark, d)


# Joins and product means ---------------------------------------------------------

def join_reviews_products(spark: SparkSession, d: str) -> DataFrame:
    return P.join_reviews_products(_t(spark, d, "reviews"), _t(spark, d, "products"))


def mean_by_product(spark: SparkSession, d: str) -> DataFrame:
    return P.mean_by_product(_scored_documents(spark, d, "asin"), "asin", "score")


def attach_product_average(spark: SparkSession, d: str) -> DataFrame:
    means = P.mean_by_product(_scored_documents(spark, d, "asin"), "asin", "score")
    return P.attach_product_average(_t(spark, d, "product_docs"), means)


def product_scores(spark: SparkSession, d: str) -> DataFrame:
    return P.product_scores(_scored(spark, d), _t(spark, d, "products")).drop("score_count")


def reviews_by_product(spark: SparkSession, d: str) -> DataFrame:
    return P.reviews_by_product(_t(spark, d, "reviews"), _t(spark, d, "products"))


def merge_running_average(spark: SparkSession, d: str) -> DataFrame:
    scored = _side_table(spark, _scored(spark, d).filter(F.col("review_time").isNotNull()).select(
        "asin", "review_time", "polarity"), "merge_running_average", d)
    cut = 1451606400  # 2016-01-01T00:00:00Z
    state = P.mean_by_product(scored.filter(F.col("review_time") < cut))
    return P.merge_running_average(state, scored.filter(F.col("review_time") >= cut))


def upsert_product_scores(spark: SparkSession, d: str) -> DataFrame:
    """Merge fresh product means into the earlier score table, written to a new location."""
    from revscore.sources.sinks import write_once
    updates = table_scoring_job(spark, d)
    merged = P.upsert_product_scores(_t(spark, d, "prior_product_scores"), updates)
    return write_once(merged, job_location(spark, "upsert_product_scores"))


def unreviewed_products(spark: SparkSession, d: str) -> DataFrame:
    from revscore.operators.scoring import scorable
    return P.unreviewed_products(_t(spark, d, "reviews"), _t(spark, d, "products"),
                                 scorable(F.col("review_text"), F.col("title")))


def product_score_changes(spark: SparkSession, d: str) -> DataFrame:
    fresh = P.product_scores(_scored(spark, d), _t(spark, d, "products"))
    return P.product_score_changes(_t(spark, d, "prior_product_scores"), fresh)


def top_products_by_sentiment(spark: SparkSession, d: str) -> DataFrame:
    scores = _side_table(spark, P.product_scores(_scored(spark, d), _t(spark, d, "products")),
                         "top_products_by_sentiment", d)
    return P.top_products_by_sentiment(scores)


# Statistics -------------------------------------------------------------------

def rating_correlation(spark: SparkSession, d: str) -> DataFrame:
    return stats.rating_correlation(_scored(spark, d))


def product_rating_correlation(spark: SparkSession, d: str) -> DataFrame:
    return stats.product_rating_correlation(_scored(spark, d))


def polarity_star_regression(spark: SparkSession, d: str) -> DataFrame:
    return stats.polarity_star_regression(_scored(spark, d))


def polarity_histogram(spark: SparkSession, d: str) -> DataFrame:
    return R.polarity_histogram(_scored(spark, d))


def sentiment_by_star_bucket(spark: SparkSession, d: str) -> DataFrame:
    return R.sentiment_by_star_bucket(_scored(spark, d))


def star_score_disagreement(spark: SparkSession, d: str) -> DataFrame:
    return R.star_score_disagreement(_scored(spark, d))


def monthly_sentiment(spark: SparkSession, d: str) -> DataFrame:
    return R.monthly_sentiment(_scored(spark, d))


def sentiment_by_year(spark: SparkSession, d: str) -> DataFrame:
    from revscore.functions.review import review_year
    docs = _scored_documents(spark, d, "overall", "reviewTime").withColumn(
        "review_year", review_year(F.col("reviewTime")))
    return docs.filter(F.col("review_year").isNotNull()).groupBy("review_year").agg(
        F.count(F.lit(1)).alias("n"), F.avg("overall").alias("mean_stars"),
        F.count("score").alias("n_scored"), F.avg("score").alias("mean_score"))


def reviewer_sentiment(spark: SparkSession, d: str) -> DataFrame:
    docs = _scored_documents(spark, d, "overall", "asin", "reviewerID").filter(
        F.col("reviewerID").isNotNull())
    return docs.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("n"), F.count("score").alias("n_scored"),
        F.avg("overall").alias("mean_stars"), F.avg("score").alias("mean_score"),
        F.count_distinct("asin").alias("n_products"))


def approx_distinct_reviewers(spark: SparkSession, d: str) -> DataFrame:
    return stats.approx_distinct_reviewers(distinct_documents(
        _t(spark, d, "review_docs").select("_id", "asin", "reviewerID")))


def approx_polarity_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return stats.approx_polarity_quantiles(_scored(spark, d))


def approx_top_products(spark: SparkSession, d: str) -> DataFrame:
    return stats.approx_top_products(_t(spark, d, "reviews"))


def approx_rating_correlation(spark: SparkSession, d: str) -> DataFrame:
    """Pearson's r from a sample of about 20,000 complete pairs, scoring only the sample."""
    from revscore.operators.scoring import scorable
    reviews = _t(spark, d, "reviews")
    candidates = reviews.filter(F.col("overall").isNotNull()
                                & scorable(F.col("review_text"), F.col("title"))).count()
    fraction = stats.sample_fraction_for(candidates, SAMPLED_PAIRS)
    sample = stats.sampled(reviews, fraction, seed=7)
    r = stats.rating_correlation(_score(sample, _words(spark, d)))
    return r.select(F.col("n").alias("n_used"), "pearson")


# Profile ------------------------------------------------------------------------

def review_features(spark: SparkSession, d: str) -> DataFrame:
    return profile.review_features(profile.profiled_documents(_t(spark, d, "review_docs")))


def field_presence(spark: SparkSession, d: str) -> DataFrame:
    return profile.field_presence(profile.profiled_documents(_t(spark, d, "review_docs")))


def length_profile(spark: SparkSession, d: str) -> DataFrame:
    return profile.length_profile(profile.profiled_documents(_t(spark, d, "review_docs")))


def corpus_profile_job(spark: SparkSession, d: str) -> DataFrame:
    return jobs.corpus_profile_job(_t(spark, d, "review_docs"))


# Quality -------------------------------------------------------------------------

def orphan_reviews(spark: SparkSession, d: str) -> DataFrame:
    """Orphan review documents, written to their own quarantine table."""
    orphans = quality.orphan_reviews(distinct_documents(
        _t(spark, d, "review_docs").select(F.col("_id").alias("doc_id"), "asin"), "doc_id"), _t(spark, d, "product_docs"))
    return _side_table(spark, orphans, "orphan_reviews", d)


def duplicate_documents(spark: SparkSession, d: str) -> DataFrame:
    return quality.duplicate_documents(_t(spark, d, "review_docs"))


def late_reviews(spark: SparkSession, d: str) -> DataFrame:
    """Late reviews, written to a side table for review."""
    return _side_table(spark, R.late_reviews(_t(spark, d, "reviews")), "late_reviews", d)


# Vocabulary -----------------------------------------------------------------------

def lexicon_coverage(spark: SparkSession, d: str) -> DataFrame:
    sc, seg = _scorer_input(spark, d)
    return vocabulary.lexicon_coverage(sc.tokens(seg), sc.words)


def unknown_token_frequency(spark: SparkSession, d: str) -> DataFrame:
    sc, seg = _scorer_input(spark, d)
    return vocabulary.unknown_token_frequency(sc.tokens(seg), sc.words)


def learned_word_valence(spark: SparkSession, d: str) -> DataFrame:
    return vocabulary.learned_word_valence(_t(spark, d, "reviews"), _words(spark, d))


def star_prediction_model(spark: SparkSession, d: str) -> DataFrame:
    """Train on reviews with id mod 5 != 0, predict those with id mod 5 = 0."""
    labelled = labelled_reviews(_t(spark, d, "reviews"))
    train = labelled.filter(F.col("id") % 5 != 0)
    test = labelled.filter(F.col("id") % 5 == 0)
    model = train_star_model(train, job_location(spark, "star_prediction_model") + "/model")
    return predict_stars(model, test)


def word_list_coverage_by_list(spark: SparkSession, d: str) -> DataFrame:
    """Used keys per word list; the unused ones go to a table of their own."""
    sc, seg = _scorer_input(spark, d)
    use = _side_table(spark, vocabulary.word_list_use(seg, sc.words), "word_list_use", d)
    _side_table(spark, use.where(~F.col("used")).select("list", "token"), "unused_word_list_keys", d)
    return vocabulary.word_list_coverage(use)


# Products and reviewers -----------------------------------------------------------

def reviewer_adjusted_scores(spark: SparkSession, d: str) -> DataFrame:
    return adjusted_scores(_scored_documents(spark, d, "asin", "reviewerID"),
                           job_location(spark, "reviewer_leanings"))


def product_topic_sentiment(spark: SparkSession, d: str) -> DataFrame:
    return topics.product_topic_sentiment(_t(spark, d, "reviews"), _words(spark, d))


def category_brand_sentiment(spark: SparkSession, d: str) -> DataFrame:
    return market.category_brand_sentiment(_scored_documents(spark, d, "asin", "overall"),
                                           _t(spark, d, "product_docs"))


def product_page_highlights(spark: SparkSession, d: str) -> DataFrame:
    return market.product_page_highlights(
        _scored_documents(spark, d, "asin", "helpful", "unixReviewTime"), _t(spark, d, "review_docs"))


def product_sentiment_trend(spark: SparkSession, d: str) -> DataFrame:
    return market.sentiment_trend(monthly_sentiment(spark, d))


def score_with_starter_lists(spark: SparkSession, d: str) -> DataFrame:
    return _score(_t(spark, d, "reviews"), WL.starter_lists(spark)).select("id", "polarity")


def stars_before_review(spark: SparkSession, d: str) -> DataFrame:
    return running.stars_before_review(_t(spark, d, "reviews"))


def review_bursts(spark: SparkSession, d: str) -> DataFrame:
    return running.review_bursts(_scored(spark, d))


# Jobs ---------------------------------------------------------------------------

def publish_scores_job(spark: SparkSession, d: str) -> DataFrame:
    return jobs.publish_scores(spark, _t(spark, d, "reviews"), _t(spark, d, "products"),
                               _words(spark, d), job_location(spark, "publish_scores_job"))


def table_scoring_job(spark: SparkSession, d: str) -> DataFrame:
    res = jobs.table_scoring_job(spark, _t(spark, d, "reviews"), _t(spark, d, "products"),
                                 _words(spark, d), job_location(spark, "table_scoring_job"))
    return res.rows


def document_scoring_job(spark: SparkSession, d: str) -> DataFrame:
    res = jobs.document_scoring_job(spark, _t(spark, d, "review_docs"),
                                    _t(spark, d, "product_docs"), _words(spark, d),
                                    job_location(spark, "document_scoring_job"))
    return res.rows


def write_scored_reviews(spark: SparkSession, d: str) -> DataFrame:
    return jobs.write_scored_reviews(spark, _t(spark, d, "reviews"), _words(spark, d),
                                     job_location(spark, "write_scored_reviews"))


def write_score_documents(spark: SparkSession, d: str) -> DataFrame:
    return jobs.write_score_documents(spark, _t(spark, d, "review_docs"), _words(spark, d),
                                      job_location(spark, "write_score_documents"))


def incremental_product_means(spark: SparkSession, d: str) -> DataFrame:
    return jobs.incremental_product_means(spark, _t(spark, d, "reviews"), _words(spark, d),
                                          job_location(spark, "incremental_product_means"))


def paged_incremental_scoring(spark: SparkSession, d: str) -> DataFrame:
    res = jobs.paged_incremental_scoring(spark, _t(spark, d, "reviews"), _t(spark, d, "products"),
                                         _words(spark, d),
                                         job_location(spark, "paged_incremental_scoring"))
    return res.rows



# Streams --------------------------------------------------------------------------

def _review_stream(spark, d):
    from revscore.streaming.jobs import review_stream
    return review_stream(spark, f"{d.rstrip('/')}/reviews.parquet")


def streaming_review_scoring(spark: SparkSession, d: str) -> DataFrame:
    from revscore.streaming import jobs as S
    return S.streaming_review_scoring(spark, _review_stream(spark, d), _words(spark, d),
                                      job_location(spark, "streaming_review_scoring"))


def streaming_product_means(spark: SparkSession, d: str) -> DataFrame:
    from revscore.streaming import jobs as S
    return S.streaming_product_means(spark, _review_stream(spark, d), _words(spark, d),
                                     job_location(spark, "streaming_product_means"))


def streaming_monthly_sentiment(spark: SparkSession, d: str) -> DataFrame:
    from revscore.streaming import jobs as S
    return S.streaming_monthly_sentiment(spark, _review_stream(spark, d), _words(spark, d),
                                         job_location(spark, "streaming_monthly_sentiment"))


def streaming_document_intake(spark: SparkSession, d: str) -> DataFrame:
    from revscore.streaming import jobs as S
    stream = S.file_stream(spark, f"{d.rstrip('/')}/review_docs.parquet", _t(spark, d, "review_docs").schema)
    return S.document_intake(spark, stream, job_location(spark, "streaming_document_intake"))


def reviews_by_product_chunks(spark: SparkSession, d: str) -> DataFrame:
    """Each product's reviews nested in id order, in lists bounded by id range."""
    return P.reviews_by_product_chunks(_t(spark, d, "reviews"), _t(spark, d, "products"))
