"""What the buyers of a product praise and complain about more than others do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscore.operators.scoring import Scorer, partition_by_id, prepare_reviews
from revscore.session import job_location
from revscore.sources.sinks import write_once
from revscore.sources.wordlists import WordLists


def sentence_topics(reviews: DataFrame, words: WordLists) -> DataFrame:
    """(asin, compound, topics) of every sentence and title of a review with a product.

    Topics are the distinct lower-cased words without an apostrophe that no word
    list scores. They are gathered from the tokens that give the score, so a text is
    split into tokens once, and words are not shuffled.
    """
    scorer = Scorer(words)
    reviews = reviews.where(F.col("asin").isNotNull())
    word = F.col("token_lower")
    topic = F.when(~F.col("masked") & ~F.col("listed") & word.rlike(r"\p{L}") & ~F.contains(word, F.lit("'")), word)
    sentences = scorer.sentence_scores(scorer.segments(prepare_reviews(reviews)), all_sentences=True,
                                       gathered=topic).withColumnRenamed("gathered", "topics")
    products = partition_by_id(reviews.select("id", "asin"))
    return sentences.join(products, "id").select("asin", "compound", "topics")


def product_topic_sentiment(reviews: DataFrame, words: WordLists, most: int = 5) -> DataFrame:
    """Up to ``most`` topics per product and side that stand out there, strongest first.

    A topic stands out by the mean score of the product's sentences with it, less what
    the product's mean and the topic's mean elsewhere let expect, times the root of
    their number. Columns: asin, side, rank, topic, n_sentences, mean_compound, strength.
    """
    spark = reviews.sparkSession
    sentences = write_once(sentence_topics(reviews, words), job_location(spark, "sentence_topics"))
    overall = sentences.agg(F.avg("compound")).first()[0] or 0.0
    products = sentences.groupBy("asin").agg(F.avg("compound").alias("of_product"))
    pairs = write_once(sentences.select("asin", "compound", F.explode("topics").alias("topic"))
                       .groupBy("asin", "topic").agg(F.count("*").alias("n_sentences"),
                                                     F.sum("compound").alias("sum")),
                       job_location(spark, "product_topics"))
    topics = pairs.groupBy("topic").agg((F.sum("sum") / F.sum("n_sentences")).alias("of_topic"))
    mean = F.col("sum") / F.col("n_sentences")
    strength = F.round((mean - F.col("of_product") - F.col("of_topic") + F.lit(overall))
                       * F.sqrt("n_sentences"), 9)
    found = pairs.join(products, "asin").join(topics, "topic").select(
        "asin", "topic", "n_sentences", mean.alias("mean_compound"), strength.alias("strength"))
    side = F.when(F.col("strength") > 0, "praise").otherwise("complaint")
    order = Window.partitionBy("asin", "side").orderBy(F.desc(F.abs("strength")), "topic")
    return (found.where("strength != 0").withColumn("side", side)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("asin", "side", "rank", "topic", "n_sentences", "mean_compound", "strength"))
