"""Row checks that report one row per (record, problem) for quarantine.

Each check is a boolean column; the problems of a row are gathered into an array
and exploded, so all checks run in one pass with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _problems(df: DataFrame, keys: list[str], checks: dict[str, F.Column]) -> DataFrame:
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    return (
        df.select(*keys, F.explode(F.array_compact(flagged)).alias("problem"))
    )


def dictionary_record_problems(records: DataFrame) -> DataFrame:
    """``record_id, problem`` for stored dictionary records.

    missing_word, missing_documents, missing_count; count_mismatch when a count is
    present and differs from the number of distinct names (no list counts 0);
    unsorted_documents when a list is not strictly ascending by code point, which
    includes a repeated name.
    """
    docs = F.col("documents")
    distinct_n = F.size(F.coalesce(F.array_distinct(docs), F.array().cast("array<string>")))
    strictly_sorted = docs == F.sort_array(F.array_distinct(docs))
    checks = {
        "missing_word": F.col("word").isNull(),
        "missing_documents": docs.isNull(),
        "missing_count": F.col("count").isNull(),
        "count_mismatch": F.col("count").isNotNull() & (F.col("count") != distinct_n),
        "unsorted_documents": docs.isNotNull() & ~F.coalesce(strictly_sorted, F.lit(False)),
    }
    return _problems(records, ["record_id"], checks)


def tagged_doc_problems(tagged: DataFrame) -> DataFrame:
    """``doc_id, tagger, tagged_at, problem`` for externally tagged documents.

    missing_pos, missing_ner; length_mismatch when two non-null arrays among
    tokens, pos_tags and ner_tags differ in length; null_tag when a tag element is
    null. A repeated input row reports its problems again.
    """
    toks, pos, ner = F.col("tokens"), F.col("pos_tags"), F.col("ner_tags")

    def differ(a, b):
        return F.coalesce(F.size(a) != F.size(b), F.lit(False)) & a.isNotNull() & b.isNotNull()

    def has_null(a):
        return F.coalesce(F.exists(a, lambda x: x.isNull()), F.lit(False))

    checks = {
        "missing_pos": pos.isNull(),
        "missing_ner": ner.isNull(),
        "length_mismatch": differ(toks, pos) | differ(toks, ner) | differ(pos, ner),
        "null_tag": has_null(pos) | has_null(ner),
    }
    return _problems(tagged, ["doc_id", "tagger", "tagged_at"], checks)
