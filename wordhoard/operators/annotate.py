"""Token annotation from model tables the caller supplies.

tokenize   text -> ordered tokens with code-point spans
embed      token -> word vector, by exact lowercase lookup (zeros when unknown)
tag_pos    token -> part of speech, by lexicon lookup, else fixed spelling rules
tag_ner    token -> entity tag, by greedy longest match against a phrase list

The model tables (lexicon, gazetteer, vectors) are ordinary DataFrames joined to
the token table; Spark broadcasts them when they are small and shuffles otherwise.
These are rule-based stand-ins for trained taggers; their tags are only as good as
the tables they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordhoard.functions.text import ASCII_SPACE

# A token is a run of Unicode letters and numbers, extended by groups of one
# apostrophe or hyphen followed by another such run; otherwise any single
# character that is not a letter, number or ASCII whitespace.
# The quantifiers are possessive: they never give characters back, so a text of any
# length is matched without recursion.
TOKEN = r"[\p{L}\p{N}]++(?:['-][\p{L}\p{N}]++)*+|[^\p{L}\p{N}" + ASCII_SPACE + "]"
# Tokens plus the whitespace runs between them cover every character of a text.
PIECE = TOKEN + "|[" + ASCII_SPACE + "]++"


def token_list(text: str) -> F.Column:
    """The tokens of a text in order, as an array; null for a null text."""
    return F.regexp_extract_all(F.col(text), F.lit(TOKEN), 0)


def tokenize(texts: DataFrame, id_col: str, text_col: str = "text") -> DataFrame:
    """``<id_col>, idx, token, begin, end`` for every token, idx from 0 per text,
    begin/end the code-point offsets of the first and last character (inclusive).

    The text is cut into tokens and whitespace runs, which together cover it; a
    running sum of piece lengths per text gives the offsets. The texts are
    hash-partitioned by id before they are cut, so the one shuffle moves the
    compact texts rather than every piece, and the window that numbers the tokens
    reuses that partitioning."""
    pieces = (
        texts.where(F.col(text_col).isNotNull() & (F.col(text_col) != ""))
        .select(id_col, text_col)
        .repartition(id_col)
        .select(F.col(id_col), F.posexplode(F.regexp_extract_all(F.col(text_col), F.lit(PIECE), 0)).alias("pos", "piece"))
    )
    is_token = ~F.col("piece").rlike("^[" + ASCII_SPACE + "]")
    w = Window.partitionBy(id_col).orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length = F.length("piece")
    laid = pieces.select(
        id_col,
        "piece",
        is_token.alias("is_token"),
        (F.sum(length).over(w) - length).alias("begin"),
        (F.sum(is_token.cast("int")).over(w) - 1).alias("idx"),
    )
    return laid.where("is_token").select(
        id_col,
        F.col("idx").cast("bigint").alias("idx"),
        F.col("piece").alias("token"),
        F.col("begin").cast("int").alias("begin"),
        (F.col("begin") + F.length("piece") - 1).cast("int").alias("end"),
    )


def document_spans(texts: DataFrame, id_col: str, text_col: str = "text") -> DataFrame:
    """``<id_col>, begin, end``: each non-empty text as one document spanning the
    whole text, end inclusive."""
    return texts.where(F.col(text_col).isNotNull() & (F.col(text_col) != "")).select(
        id_col, F.lit(0).alias("begin"), (F.length(text_col) - 1).alias("end")
    )


def embed(tokens: DataFrame, vectors: DataFrame, dim: int = 100) -> DataFrame:
    """Adds ``vector``: the vector of the entry whose word equals the lowercased
    token exactly; `dim` zeros when there is none or its vector is null."""
    table = vectors.select(F.col("word").alias("_vword"), F.col("vector").alias("_vec"))
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    joined = tokens.join(table, F.lower(tokens["token"]) == table["_vword"], "left")
    return joined.withColumn("vector", F.coalesce(F.col("_vec"), zeros)).drop("_vword", "_vec")


def spelling_rule(token: F.Column) -> F.Column:
    """Tag for a word missing from the lexicon; the first rule that holds wins."""
    return (
        F.when(token.rlike(r"^[0-9]+\z"), "CD")
        .when(~token.rlike(r"[\p{L}\p{N}]"), "SYM")
        .when(F.lower(token).endswith("ble"), "JJ")
        .when(token.rlike(r"^\p{Lu}"), "NNP")
        .when(token.endswith("ly"), "RB")
        .when(token.endswith("ing"), "VBG")
        .when(token.endswith("ed"), "VBD")
        .otherwise("NN")
    )


def tag_pos(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Adds ``pos``: the smallest non-null lexicon tag of the entries whose word
    equals the lowercased token, else the spelling rules."""
    lex = (
        lexicon.where(F.col("word").isNotNull() & F.col("pos").isNotNull())
        .groupBy(F.col("word").alias("_lword"))
        .agg(F.min("pos").alias("_lpos"))
    )
    joined = tokens.join(lex, F.lower(tokens["token"]) == lex["_lword"], "left")
    return joined.withColumn("pos", F.coalesce(F.col("_lpos"), spelling_rule(F.col("token")))).drop(
        "_lword", "_lpos"
    )


def phrase_table(gazetteer: DataFrame) -> DataFrame:
    """Gazetteer phrases tokenized like texts: ``gram, glen, ner``, where gram is the
    phrase's tokens joined by single spaces (tokens never hold ASCII whitespace, so
    the key is exact) and a phrase listed with several tags keeps the smallest."""
    toks = F.regexp_extract_all(F.col("phrase"), F.lit(TOKEN), 0)
    return (
        gazetteer.where(F.col("phrase").isNotNull() & F.col("ner").isNotNull())
        .select(toks.alias("toks"), "ner")
        .where(F.size("toks") > 0)
        .groupBy(F.array_join("toks", " ").alias("gram"), F.size("toks").alias("glen"))
        .agg(F.min("ner").alias("ner"))
    )


_MATCH = "struct<idx:bigint,glen:int,ner:string>"


def tag_ner(tokens: DataFrame, gazetteer: DataFrame, id_col: str) -> DataFrame:
    """Adds ``ner`` by longest match, scanning each text from its first token.

    1. For every token, the n-grams starting there (n up to the longest phrase)
       are joined with the phrase table; the longest hit is that position's match.
    2. Per text, its matches in order are folded left: a match is taken when it
       starts at or after the end of the last taken one, which is exactly where a
       left-to-right scan would stand. Only texts with matches take part, the fold
       runs over matches, not tokens, and only within a cluster of overlapping
       matches (a match clear of all earlier ones always starts a new cluster).
    3. Tokens covered by taken matches get the phrase's tag; all others get 'O'.
    """
    phrases = phrase_table(gazetteer)
    longest = phrases.agg(F.max("glen")).first()[0]
    if not longest:
        return tokens.withColumn("ner", F.lit("O"))
    w = Window.partitionBy(id_col).orderBy("idx")
    ahead_names = [f"_next{j}" for j in range(1, longest)]
    ahead_df = tokens.select(
        id_col, "idx", "token", *[F.lead("token", j).over(w).alias(n) for j, n in enumerate(ahead_names, 1)]
    )
    grams = []
    for n in range(1, longest + 1):
        parts = [F.col("token")] + [F.col(c) for c in ahead_names[: n - 1]]
        gram = F.concat_ws(" ", *parts)
        if n > 1:
            gram = F.when(F.col(ahead_names[n - 2]).isNotNull(), gram)
        grams.append(F.struct(F.lit(n).alias("glen"), gram.alias("gram")))
    candidates = ahead_df.select(id_col, "idx", F.inline(F.array(*grams))).where(F.col("gram").isNotNull())
    hits = candidates.join(phrases, ["gram", "glen"])
    best = hits.groupBy(id_col, "idx").agg(F.max_by(F.struct("glen", "ner"), "glen").alias("m"))
    best = best.select(id_col, F.col("idx").cast("bigint").alias("idx"), "m.glen", "m.ner")
    # Matches that start at or after the end of every earlier match of their text
    # are always taken and start a new cluster; the scan only has to be folded
    # within a cluster of overlapping matches, so its cost stays linear in the
    # number of matches for ordinary text.
    by_pos = Window.partitionBy(id_col).orderBy("idx")
    reach = F.max(F.col("idx") + F.col("glen")).over(by_pos.rowsBetween(Window.unboundedPreceding, -1))
    clustered = best.withColumn("_starts", (reach.isNull() | (F.col("idx") >= reach)).cast("int")).withColumn(
        "_cluster", F.sum("_starts").over(by_pos.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    per_text = clustered.groupBy(id_col, "_cluster").agg(
        F.sort_array(F.collect_list(F.struct("idx", "glen", "ner"))).alias("ms")
    )
    start = F.struct(F.lit(0).cast("bigint").alias("next"), F.array().cast(f"array<{_MATCH}>").alias("taken"))

    def step(acc, x):
        return F.when(
            x["idx"] >= acc["next"],
            F.struct((x["idx"] + x["glen"]).cast("bigint").alias("next"), F.array_append(acc["taken"], x).alias("taken")),
        ).otherwise(acc)

    taken = per_text.select(id_col, F.explode(F.aggregate("ms", start, step)["taken"]).alias("t"))
    covered = taken.select(
        id_col,
        F.explode(F.sequence(F.col("t.idx"), F.col("t.idx") + F.col("t.glen") - 1)).alias("idx"),
        F.col("t.ner").alias("_tag"),
    )
    return (
        tokens.join(covered, [id_col, "idx"], "left")
        .withColumn("ner", F.coalesce("_tag", F.lit("O")))
        .drop("_tag")
    )
