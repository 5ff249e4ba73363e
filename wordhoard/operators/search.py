"""All-terms (AND) search over word postings.

A query matches a document when every one of its distinct terms has the document
among its postings. Queries are answered as a table, not one at a time: queries
with the same term set are answered together, so a query repeated thousands of
times in a log costs a few evaluations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordhoard.functions.text import SPACE_RUN, clean_document, search_terms, split_words
from wordhoard.operators.index import explode_postings, file_words
from wordhoard.operators.matching import holder_counts, holder_names, holders, per_block, phrase_holders
from wordhoard.sources.workspace import checkpointed

def query_terms(queries: DataFrame, id_col: str = "query_id", text_col: str = "query_text") -> DataFrame:
    """``query_id, term``: distinct lowercase terms of each query, split on ASCII
    whitespace and otherwise untouched (punctuation stays part of a term)."""
    return queries.select(
        F.col(id_col).alias("query_id"), F.explode(search_terms(F.col(text_col))).alias("term")
    )


def _term_set() -> Column:
    return F.array_sort(search_terms("query_text"))


def different_queries(queries: DataFrame) -> DataFrame:
    """``query_id, query_text``: the first query of each set of terms. `format_matches` and
    `match_counts` need only the matches of these."""
    first = F.min(F.struct("query_id", "query_text")).alias("first")
    return queries.groupBy(_term_set().alias("terms")).agg(first).select("first.*")


def cleaned_query_terms(
    queries: DataFrame, id_col: str = "query_id", text_col: str = "query_text"
) -> DataFrame:
    """``query_id, term`` after cleaning the query exactly as documents are cleaned."""
    cleaned = clean_document(F.col(text_col))
    return queries.select(
        F.col(id_col).alias("query_id"),
        F.explode(F.array_distinct(split_words(cleaned))).alias("term"),
    )


def query_phrases(queries: DataFrame) -> DataFrame:
    """``query_id, phrase``: each query in lower case with single spaces, terms in the
    order typed. Queries with a term that no cleaned text can hold are left out."""
    phrase = F.array_join(split_words(F.lower("query_text"), SPACE_RUN), " ")
    return queries.select("query_id", phrase.alias("phrase")).where(F.col("phrase").rlike(r"^[a-z ]+\z"))


def match_phrases(phrases: DataFrame, files: DataFrame) -> DataFrame:
    """``query_id, doc`` for every document with a file (``path, doc, cleaned``) that has
    the words of the phrase next to each other. Each distinct phrase is answered once.

    Places of words are compared within blocks of files; only the files that hold a whole
    phrase leave their block. For a single word, any document with it is a match."""
    longer = F.contains("phrase", F.lit(" "))
    words = phrases.where(~longer).select("query_id", F.col("phrase").alias("term"))
    single = match_all_terms(words, file_words(files).select("word", "doc"))

    asked = phrases.where(longer).select("phrase").distinct().select(F.split("phrase", " ").alias("terms"), F.array("phrase").alias("phrases"))
    wanted = asked.select(F.explode("terms").alias("word")).distinct()
    places = explode_postings(files).join(wanted, "word", "left_semi").select("word", F.col("path").alias("doc"), "word_no")
    found = per_block(asked, checkpointed(places), phrase_holders, "phrase string, doc string").withColumnRenamed("doc", "path")
    named = found.join(files.select("path", "doc"), "path").select("phrase", "doc").distinct()
    return single.unionByName(phrases.join(named, "phrase").select("query_id", "doc"))


def _answered(terms: DataFrame, postings: DataFrame, answer: Callable, kind: str, by_name: bool = False) -> DataFrame:
    """``query_id`` and a column of this `kind`: what `answer` gives for each block of
    documents and query. Queries with the same terms are answered together."""
    sets = terms.groupBy("query_id").agg(F.sort_array(F.collect_set("term")).alias("terms"))
    # A set that very many queries share is dealt into a few rows.
    some = F.pmod(F.xxhash64("query_id"), F.lit(16))
    asked = sets.groupBy("terms", some.alias("some")).agg(F.collect_list("query_id").alias("queries")).drop("some")
    wanted = terms.select(F.col("term").alias("word")).distinct()
    term_docs = checkpointed(postings.join(wanted, "word", "left_semi").select("word", "doc").distinct())
    query_id = terms.schema["query_id"].dataType.simpleString()
    found = per_block(asked, term_docs, answer, f"queries array<{query_id}>, {kind}", by_name)
    return found.select(F.explode("queries").alias("query_id"), kind.split()[0])


def match_all_terms(terms: DataFrame, postings: DataFrame) -> DataFrame:
    """``query_id, doc`` for every document holding all terms of its query.

    `terms` is ``query_id, term`` (distinct per query); `postings` is ``word, doc``
    and may repeat pairs. Postings of the queried words and the queries are all that is
    shuffled; matches, which can be thousands of times as many, are written out where they
    are found.
    """
    return _answered(terms, postings, holders, "docs array<string>").select("query_id", F.explode("docs").alias("doc"))


def count_all_terms(terms: DataFrame, postings: DataFrame) -> DataFrame:
    """``query_id, n_docs``: how many documents `match_all_terms` would give, in parts that
    add up. No match leaves the block of documents where it is counted."""
    return _answered(terms, postings, holder_counts, "n_docs bigint")


def name_all_terms(terms: DataFrame, postings: DataFrame) -> DataFrame:
    """``query_id, names``: the documents that `match_all_terms` would give, as text. Each
    block of documents gives one part of a query's line; parts sort by their first name."""
    return _answered(terms, postings, holder_names, "names struct<first:string,joined:string>", by_name=True)


def match_all_terms_in_records(terms: DataFrame, records: DataFrame, match: Callable = match_all_terms) -> DataFrame:
    """``query_id, doc`` answered from dictionary records (``word, documents``), or what
    else `match` gives. Records are narrowed to the queried words before their document
    lists are exploded, so a large store is filtered on one column before any expansion."""
    wanted = terms.select(F.col("term").alias("word")).distinct()
    return match(terms, store_postings(records.join(wanted, "word", "left_semi")))


def store_postings(records: DataFrame) -> DataFrame:
    """``word, doc`` pairs named by dictionary records; null words and null
    document lists name nothing. Pairs may repeat."""
    return (
        records.where(F.col("word").isNotNull())
        .select("word", F.explode("documents").alias("doc"))
        .where(F.col("doc").isNotNull())
    )


def literal_terms(spark, query: str) -> list[str]:
    """Terms of one literal query, split by Spark itself so that lowercasing and
    splitting are the same as for a query table. The result is one short list."""
    row = spark.createDataFrame([(query,)], "q string").select(search_terms("q").alias("t")).first()
    return list(row["t"] or [])


def search_one(postings: DataFrame, terms: list[str]) -> DataFrame:
    """``doc`` of every document holding all `terms`. The term list becomes an
    ``IN`` filter, which reaches a Parquet scan of a stored index as a pushed filter."""
    distinct = sorted(set(terms))
    if not distinct:
        return postings.sparkSession.createDataFrame([], "doc string")
    return (
        postings.where(F.col("word").isin(distinct))
        .groupBy("doc")
        .agg(F.count_distinct("word").alias("n"))
        .where(F.col("n") == len(distinct))
        .select("doc")
    )


def format_matches(queries: DataFrame, matches: DataFrame, keep_text: bool = True) -> DataFrame:
    """One row per query: its matching names, sorted by code point and joined by
    ', '; the empty string when nothing matches. `matches` holds at least those of
    `different_queries`, by document or in parts of a line (`name_all_terms`): each line is
    made once and shared by all queries with its terms."""
    parts = F.sort_array(F.collect_list("names"))["joined"] if "names" in matches.columns else F.sort_array(F.collect_set("doc"))
    joined = matches.groupBy("query_id").agg(F.array_join(parts, ", ").alias("matches"))
    cols = ["query_id", "query_text"] if keep_text else ["query_id"]
    return _shared(queries, joined).select(*cols, F.coalesce("matches", F.lit("")).alias("matches"))


def _shared(queries: DataFrame, answers: DataFrame) -> DataFrame:
    """`queries` with the columns of `answers` to the first query that has the same terms."""
    first = different_queries(queries).join(answers, "query_id").withColumn("terms", _term_set())
    return queries.withColumn("terms", _term_set()).join(first.drop("query_id", "query_text"), "terms", "left")


def match_counts(queries: DataFrame, terms: DataFrame, matches: DataFrame) -> DataFrame:
    """``query_id, n_terms, n_matches`` for every query, zeros included. `matches` holds at
    least those of `different_queries`, each document of a query once or counted (``n_docs``)."""
    n_terms = terms.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_terms"))
    n = F.sum("n_docs") if "n_docs" in matches.columns else F.count(F.lit(1))
    n_matches = matches.groupBy("query_id").agg(n.alias("n_matches"))
    return (
        _shared(queries, n_matches)
        .join(n_terms, "query_id", "left")
        .select(
            "query_id",
            F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"),
            F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches"),
        )
    )
