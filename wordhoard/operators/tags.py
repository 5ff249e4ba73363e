"""Part-of-speech by entity tag counts, views and crosstab.

Two pairings are offered. The default, ``cartesian``, pairs every POS tag of a
document with every NER tag of the same document, as two successive explodes do:
p and q tags give p·q pairs. That expansion is never materialised; each side is
reduced to a per-document histogram and the pair count is the product of the two
histogram entries. ``aligned`` pairs the i-th tags of each token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _histogram(arr: Column, tag: str, n: str) -> Column:
    """array<struct<tag, n>>: each distinct element of `arr` (null included) with
    its number of occurrences."""
    return F.transform(
        F.array_distinct(arr),
        lambda t: F.struct(t.alias(tag), F.size(F.filter(arr, lambda x: x.eqNullSafe(t))).alias(n)),
    )


def explode_tag_pairs(tagged: DataFrame, pos: str = "pos_tags", ner: str = "ner_tags", pairing: str = "cartesian") -> DataFrame:
    """The raw ``pos, ner`` pair rows. Cartesian pairing emits p·q rows for a row
    of p POS and q NER tags, so use it to inspect small inputs; the counting
    operators never build these rows."""
    if pairing == "aligned":
        ok = F.col(pos).isNotNull() & F.col(ner).isNotNull() & (F.size(pos) == F.size(ner))
        return tagged.where(ok).select(F.inline(F.arrays_zip(F.col(pos).alias("pos"), F.col(ner).alias("ner"))))
    if pairing != "cartesian":
        raise ValueError("pairing must be 'cartesian' or 'aligned'")
    return tagged.select(F.col(ner).alias("_n"), F.explode(pos).alias("pos")).select("pos", F.explode("_n").alias("ner"))


def pair_counts(tagged: DataFrame, pos: str = "pos_tags", ner: str = "ner_tags") -> DataFrame:
    """Cartesian pair counts over rows holding two tag arrays: ``pos, ner, count``.

    Each row turns into (distinct POS) × (distinct NER) histogram rows inside its
    own task; one shuffle on (pos, ner), with partial sums map-side, gives totals."""
    per_pos = tagged.select(F.col(ner).alias("_ner_tags"), F.inline(_histogram(F.col(pos), "pos", "pc")))
    per_pair = per_pos.select("pos", "pc", F.inline(_histogram(F.col("_ner_tags"), "ner", "nc")))
    return per_pair.groupBy("pos", "ner").agg(
        F.sum(F.col("pc").cast("bigint") * F.col("nc").cast("bigint")).alias("count")
    )


def aligned_pair_counts(tagged: DataFrame, pos: str = "pos_tags", ner: str = "ner_tags") -> DataFrame:
    """Per-token pair counts: only rows whose two arrays are non-null and equally
    long give pairs, the i-th POS with the i-th NER tag."""
    ok = F.col(pos).isNotNull() & F.col(ner).isNotNull() & (F.size(pos) == F.size(ner))
    zipped = tagged.where(ok).select(
        F.inline(F.arrays_zip(F.col(pos).alias("pos"), F.col(ner).alias("ner")))
    )
    return zipped.groupBy("pos", "ner").agg(F.count(F.lit(1)).alias("count"))


def token_pair_counts(tokens: DataFrame, doc: str, pos: str = "pos", ner: str = "ner") -> DataFrame:
    """Cartesian pair counts from a token table (one row per token). One shuffle brings
    the tags of each document together, null ones included; they are then counted inside
    the document's row. Tokens without a document do not count."""
    tags = F.collect_list(F.struct(F.col(pos).alias("pos"), F.col(ner).alias("ner")))
    tagged = tokens.where(F.col(doc).isNotNull()).groupBy(doc).agg(tags.alias("tags"))
    return pair_counts(tagged.select("tags.pos", "tags.ner"), "pos", "ner")


def top_pairs(counts: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent pairs, ties by pos then ner (nulls first):
    ``rank, pos, ner, count``."""
    order = [F.desc("count"), F.asc_nulls_first("pos"), F.asc_nulls_first("ner")]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint")).select(
        "rank", "pos", "ner", "count"
    )


def filter_pairs(counts: DataFrame, pos: str, ners: list[str]) -> DataFrame:
    """Counts whose pos equals `pos` and whose ner is one of `ners`, exactly."""
    return counts.where((F.col("pos") == pos) & F.col("ner").isin(ners))


def crosstab(counts: DataFrame, ner_values: list[str] | None = None) -> DataFrame:
    """One row per pos (column ``pos_ner``) and one column per ner value; absent
    cells are 0. Without `ner_values` the distinct ner values are looked up first.

    Column names are the ner values. Spark resolves names without regard to case,
    so a value equal to an earlier one up to case (``i-org`` after ``I-ORG``) gets
    a ``#2``, ``#3``... suffix, and a null value is named ``null``."""
    grouped = counts.groupBy(F.col("pos").alias("pos_ner"))
    wide = grouped.pivot("ner", ner_values) if ner_values is not None else grouped.pivot("ner")
    wide = wide.agg(F.sum("count"))
    seen: dict[str, int] = {}
    names = []
    for name in wide.columns:
        key = name.lower()
        seen[key] = seen.get(key, 0) + 1
        names.append(name if seen[key] == 1 else f"{name}#{seen[key]}")
    return wide.toDF(*names).fillna(0)


def tagger_agreement(tagged: DataFrame) -> DataFrame:
    """How often two tagger versions agree on the same documents:
    ``tagger_a, tagger_b, n_docs, n_tokens, pos_agreement, ner_agreement``.

    Per document and tagger only the latest tagging counts (exact copies are one
    row), so each document gives at most one pair per two tagger versions: the
    self-join on the document is bounded by the number of tagger versions, not by
    the data. Tokens are
    compared position by position where both taggings have the same tokens and
    tag arrays of that length; the agreements are shares of those tokens."""
    latest = tagged.groupBy("doc_id", "tagger").agg(
        F.max_by(F.struct("tokens", "pos_tags", "ner_tags"), "tagged_at").alias("t")
    )
    a = latest.select("doc_id", F.col("tagger").alias("tagger_a"), F.col("t").alias("ta"))
    b = latest.select("doc_id", F.col("tagger").alias("tagger_b"), F.col("t").alias("tb"))
    pairs = a.join(b, "doc_id").where(F.col("tagger_a") < F.col("tagger_b"))
    n = F.size("ta.tokens")
    comparable = (
        (F.col("ta.tokens") == F.col("tb.tokens"))
        & (F.size("ta.pos_tags") == n) & (F.size("tb.pos_tags") == n)
        & (F.size("ta.ner_tags") == n) & (F.size("tb.ner_tags") == n)
    )

    def same(x, y):
        return F.size(F.filter(F.zip_with(x, y, lambda u, v: u.eqNullSafe(v)), lambda z: z))

    per_doc = pairs.select(
        "tagger_a",
        "tagger_b",
        F.when(comparable, n).otherwise(0).alias("n_tok"),
        F.when(comparable, same(F.col("ta.pos_tags"), F.col("tb.pos_tags"))).otherwise(0).alias("pos_same"),
        F.when(comparable, same(F.col("ta.ner_tags"), F.col("tb.ner_tags"))).otherwise(0).alias("ner_same"),
    )
    return per_doc.groupBy("tagger_a", "tagger_b").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("n_tok").cast("bigint").alias("n_tokens"),
        F.coalesce(F.try_divide(F.sum("pos_same").cast("double"), F.sum("n_tok").cast("double")), F.lit(0.0)).alias("pos_agreement"),
        F.coalesce(F.try_divide(F.sum("ner_same").cast("double"), F.sum("n_tok").cast("double")), F.lit(0.0)).alias("ner_agreement"),
    )


def entity_index(tagged: DataFrame) -> DataFrame:
    """``entity, type, count, documents``: the documents that mention each named entity.

    A mention is a run of tokens tagged ``I-x`` or ``B-x`` with one type x; ``B-`` starts
    a new one. Rows whose tags are missing or do not line up with their tokens are left
    out. Mentions are cut out inside each row, so only distinct ones are shuffled."""

    def kind(tag: Column) -> Column:
        return tag.substr(F.lit(3), F.length(tag))

    def mark(token: Column, tag: Column) -> Column:
        return F.when(token.isNotNull() & tag.substr(1, 2).isin("I-", "B-") & (F.length(tag) > 2), tag)

    def goes_on(tag: Column, before: Column) -> Column:
        return F.coalesce(tag.startswith("I-") & (kind(tag) == kind(before)), F.lit(False))

    def edge(tag: Column, joined: Column) -> Column:
        return F.when(tag.isNotNull() & ~joined, kind(tag))

    def places(kinds: Column) -> Column:
        found = F.transform(kinds, lambda x, i: F.when(x.isNotNull(), F.struct(i.alias("at"), x.alias("type"))))
        return F.filter(found, lambda x: x.isNotNull())

    def mention(first: Column, last: Column) -> Column:
        words = F.slice("tokens", first["at"] + 1, last["at"] - first["at"] + 1)
        return F.struct(F.array_join(words, " ").alias("entity"), first["type"].alias("type"))

    rows = tagged.where(F.col("tokens").isNotNull() & F.col("ner_tags").isNotNull() & (F.size("tokens") == F.size("ner_tags")))
    marked = rows.select("doc_id", "tokens", F.zip_with("tokens", "ner_tags", mark).alias("marks"))
    nothing = F.array(F.lit(None).cast("string"))
    joined = marked.withColumn("joined", F.zip_with("marks", F.concat(nothing, "marks"), goes_on))
    starts = places(F.zip_with("marks", "joined", edge))
    stops = places(F.zip_with("marks", F.slice("joined", 2, F.size("joined")), edge))
    mentions = joined.select("doc_id", F.inline(F.array_distinct(F.zip_with(starts, stops, mention))))
    return (
        mentions.groupBy("entity", "type")
        .agg(F.sort_array(F.collect_set("doc_id")).alias("documents"))
        .select("entity", "type", F.size("documents").cast("bigint").alias("count"), "documents")
    )
