"""How searchers change their wording from one query to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordhoard.functions.text import search_terms
from wordhoard.operators.ordering import with_global_rank


def wordings(queries: DataFrame) -> DataFrame:
    """``session_id, submitted_at, query_id, wording`` of every query with terms in a known
    session. A wording is the query's distinct terms in order, so case, order and
    repetition don't matter."""
    wording = F.array_join(F.array_sort(search_terms("query_text")), " ")
    return queries.select("session_id", "submitted_at", "query_id", wording.alias("wording")).where("session_id IS NOT NULL AND wording != ''")


def rephrasings(worded: DataFrame) -> DataFrame:
    """``before, after, n_steps``: how often one wording directly follows another one within
    a session, by time of submission and then by query_id.

    The rows are numbered over all sessions and each is joined to the next number, so a
    session of any length is spread over many tasks."""
    numbered = with_global_rank(worded, ["session_id", "submitted_at", "query_id"], "place")
    following = numbered.select((F.col("place") - 1).alias("place"), F.col("session_id").alias("_session"), F.col("wording").alias("after"))
    steps = numbered.withColumnRenamed("wording", "before").join(following, "place").where("session_id = _session AND before != after")
    return steps.groupBy("before", "after").agg(F.count(F.lit(1)).alias("n_steps"))
