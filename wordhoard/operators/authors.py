"""Who quotes whom in the archive, and how much each author counts for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordhoard.functions.text import line_key, split_lines
from wordhoard.sources.workspace import checkpointed


def author_lines(files: DataFrame) -> DataFrame:
    """``author, line`` for every line of `files` (column ``text``) with a known author.

    A line that starts with 'From: ' names the author of itself and of all lines up to
    the next such line: what follows, up to a space. One file can hold many articles.
    Texts before the first such line, or with an empty name, have no author."""
    article = F.explode(F.split("text", r"(?<![^\r\n])(?=From: )", -1))
    named = files.select(article.alias("article")).where(F.startswith("article", F.lit("From: ")))
    lines = named.select(split_lines("article").alias("lines"))
    author = F.split(F.get("lines", F.lit(0)), " ", 3)[1]
    return lines.select(author.alias("author"), F.explode("lines").alias("line")).where("author != ''")


def quotations(lines: DataFrame, min_letters: int = 20) -> DataFrame:
    """``author, quoted``: each two different authors of whom the first quotes the second,
    once. A line starting with '>' quotes every author who wrote a line with the same
    letters as their own. Lines with fewer than `min_letters` letters are too common to
    tell."""
    keyed = lines.select("author", line_key("line").alias("key"), F.startswith("line", F.lit(">")).alias("quotes"))
    keyed = checkpointed(keyed.where(F.length("key") >= min_letters).distinct())
    written = keyed.where(~F.col("quotes")).select("key", F.col("author").alias("quoted"))
    return keyed.where("quotes").join(written, "key").where("author != quoted").select("author", "quoted").distinct()


def rank_authors(authors: DataFrame, quotes: DataFrame, damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """``author, n_quoted_by, rank`` for each of the distinct `authors`. `quotes` is
    ``author, quoted``, each pair once.

    An author passes the share `damping` of their rank on to those they quote, in equal
    parts, or to everybody if they quote nobody; the rest goes to everybody. Ranks sum to 1.

    What goes to everybody adds the same to each rank. So it is enough to start each author
    with a weight of 1, to add up what quotes pass on until no weight moves by more than
    the share `tolerance`, and to divide by the sum. Chains of quotes are short, so this
    settles in a few passes, and only authors who quote take part in them."""
    share = quotes.groupBy("author").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    links = checkpointed(quotes.join(share, "author"))
    weights = checkpointed(share.select("author", F.lit(1.0).alias("weight")))
    while True:
        passed = links.join(weights, "author").groupBy("quoted").agg(F.sum(F.col("share") * F.col("weight")).alias("passed"))
        weight = 1 + F.coalesce("passed", F.lit(0.0))
        after = weights.join(passed.withColumnRenamed("quoted", "author"), "author", "left")
        after = checkpointed(after.select("author", weight.alias("weight"), (F.abs(weight - F.col("weight")) / weight).alias("moved")))
        weights = after.select("author", "weight")
        if after.where(F.col("moved") > tolerance).isEmpty():
            break
    received = links.join(weights, "author").groupBy(F.col("quoted").alias("author")).agg(
        F.count(F.lit(1)).alias("n_quoted_by"), F.sum(F.col("share") * F.col("weight")).alias("passed")
    )
    ranked = checkpointed(
        authors.join(received, "author", "left").select(
            "author", F.coalesce("n_quoted_by", F.lit(0)).cast("bigint").alias("n_quoted_by"), (1 + F.coalesce("passed", F.lit(0.0))).alias("weight")
        )
    )
    total = ranked.agg(F.sum("weight")).first()[0]
    return ranked.select("author", "n_quoted_by", (F.col("weight") / F.lit(total)).alias("rank"))
