"""Which newsgroup a text belongs to: multinomial naive Bayes over word counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordhoard.functions.text import clean_document, split_words


def article_words(articles: DataFrame) -> DataFrame:
    """``path, newsgroup, word, n``: how often each article (``path, newsgroup, text``)
    has each of its words."""
    words = articles.select("path", "newsgroup", F.sort_array(split_words(clean_document("text"))).alias("words"))
    # Equal words lie together in the sorted list, so they are counted within the row.
    places = F.slice(F.sequence(F.lit(0), F.size("words")), F.lit(1), F.size("words"))
    starts = words.withColumn("starts", F.filter(places, lambda i: (i == 0) | (F.get("words", i) != F.get("words", i - 1))))
    ends = F.transform("starts", lambda _, i: F.coalesce(F.get("starts", i + 1), F.size("words")))
    runs = starts.select("path", "newsgroup", "words", F.inline(F.arrays_zip(F.col("starts").alias("start"), ends.alias("end"))))
    return runs.select("path", "newsgroup", F.get("words", F.col("start")).alias("word"), (F.col("end") - F.col("start")).cast("bigint").alias("n"))


@dataclass
class NewsgroupModel:
    """A learned model, stored as two tables under `path`: ``words`` (a row per word with
    its weight in each newsgroup that has it) and ``groups`` (a row per newsgroup)."""

    spark: SparkSession
    path: str

    @classmethod
    def learn(cls, spark: SparkSession, articles: DataFrame, path: str) -> NewsgroupModel:
        """Count words in the articles and store the model in the new folder `path`."""
        counts = article_words(articles).groupBy("word", "newsgroup").agg(F.sum("n").alias("n"))
        entry = F.struct("newsgroup", "n", F.log(F.col("n") + 1).alias("weight"))
        counts.groupBy("word").agg(F.collect_list(entry).alias("groups")).write.parquet(f"{path}/words")
        stored = spark.read.parquet(f"{path}/words")
        n_words, n_files = stored.count(), articles.count()
        sizes = stored.select(F.inline("groups")).groupBy("newsgroup").agg(F.sum("n").alias("n"))
        files = articles.groupBy("newsgroup").agg(F.count(F.lit(1)).alias("files"))
        files.join(sizes, "newsgroup", "left").select(
            "newsgroup",
            F.log(F.col("files") / n_files).alias("prior"),
            F.log(F.coalesce("n", F.lit(0)) + F.greatest(F.lit(n_words), F.lit(1))).alias("unseen"),
        ).write.parquet(f"{path}/groups")
        return cls(spark, path)

    def predict(self, articles: DataFrame) -> DataFrame:
        """``path, newsgroup, predicted``: the likeliest newsgroup of every article, ties
        to the smallest name; null if the model has learned from no articles. Words that
        the model does not know are skipped. The list of newsgroups, a row each, is the
        only part of the model that goes through Spark's driver."""
        groups = self.spark.read.parquet(f"{self.path}/groups").collect()
        if not groups:
            return articles.select("path", "newsgroup", F.lit(None).cast("string").alias("predicted"))
        names = F.array(*[F.lit(g["newsgroup"]) for g in groups])
        weights = F.map_from_entries(F.transform("groups", lambda x: F.struct(x["newsgroup"], x["weight"])))
        words = self.spark.read.parquet(f"{self.path}/words").select("word", weights.alias("weights"))
        words = words.select("word", F.transform(names, lambda g: F.coalesce(F.try_element_at("weights", g), F.lit(0.0))).alias("weights"))
        # One row per article sums the weights of all newsgroups; a row for each would take
        # many times the memory, as every task meets words of every article.
        own = [F.sum(F.col("n") * F.get("weights", F.lit(i))).alias(f"own_{i}") for i in range(len(groups))]
        known = article_words(articles).join(words.hint("shuffle_hash"), "word").groupBy("path").agg(F.sum("n").alias("known"), *own)
        scored = articles.select("path", "newsgroup").join(known, "path", "left")

        def score(i, g):
            return F.round(g["prior"] + F.coalesce(f"own_{i}", F.lit(0.0)) - F.coalesce("known", F.lit(0)) * g["unseen"], 6)

        ranked = [F.struct((-score(i, g)).alias("cost"), F.lit(g["newsgroup"]).alias("name")) for i, g in enumerate(groups)]
        return scored.select("path", "newsgroup", F.array_min(F.array(*ranked))["name"].alias("predicted"))


def accuracy(predictions: DataFrame) -> DataFrame:
    """``newsgroup, n_articles, right_share`` over ``path, newsgroup, predicted``."""
    right = F.coalesce(F.col("predicted") == F.col("newsgroup"), F.lit(False)).cast("double")
    return predictions.groupBy("newsgroup").agg(F.count(F.lit(1)).alias("n_articles"), F.avg(right).alias("right_share"))
