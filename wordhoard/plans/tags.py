"""Tag analytics jobs: annotation from model tables, pair counts and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordhoard.operators import annotate as an
from wordhoard.operators import tags as tg
from wordhoard.operators.association import associations
from wordhoard.operators.taggers import ChainTagger, score_tagger, tag_examples, with_tags
from wordhoard.operators.validate import tagged_doc_problems
from wordhoard.operators.wordvectors import vectors_for_unknown
from wordhoard.plans.corpus import clean_documents
from wordhoard.sources.tables import read_table, table_path
from wordhoard.sources.workspace import checkpointed, fresh_dir

VECTOR_DIM = 100
COUNT_SCHEMA = "pos string, ner string, count bigint"
TOKEN_TABLE = (
    "sample_id bigint, idx bigint, token string, begin int, end int, "
    "vector array<float>, pos string, ner string"
)


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "nlp_samples")


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The text table to annotate, read with the schema its file declares."""
    return spark.read.parquet(table_path(folder, "nlp_samples"))


def assemble_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``sample_id, begin, end``: each non-empty sample as one document spanning
    its whole text (end inclusive), the unit the annotators work on."""
    return an.document_spans(_samples(spark, folder), "sample_id").select(
        "sample_id", F.col("begin").cast("int"), F.col("end").cast("int")
    )


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """``sample_id, idx, token, begin, end`` for every token of every sample."""
    return an.tokenize(_samples(spark, folder), "sample_id")


def embed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``sample_id, idx, token, vector`` from the supplied word vectors."""
    tokens = an.tokenize(_samples(spark, folder), "sample_id")
    return an.embed(tokens, read_table(spark, folder, "word_vectors"), VECTOR_DIM).select(
        "sample_id", "idx", "token", "vector"
    )


def vectors_for_unknown_words(spark: SparkSession, folder: str) -> DataFrame:
    """``word, vector`` for every corpus word that the supplied vectors lack, in their space.
    Unioned with them, the table gives `embed_tokens` a vector for these words too."""
    words = read_table(spark, folder, "word_vectors")
    return vectors_for_unknown(clean_documents(spark, folder), words, VECTOR_DIM)


def tag_pos(spark: SparkSession, folder: str) -> DataFrame:
    """``sample_id, idx, token, pos`` from the supplied lexicon and spelling rules."""
    tokens = an.tokenize(_samples(spark, folder), "sample_id")
    return an.tag_pos(tokens, read_table(spark, folder, "lexicon")).select("sample_id", "idx", "token", "pos")


def tag_ner(spark: SparkSession, folder: str) -> DataFrame:
    """``sample_id, idx, token, ner`` by longest match against the gazetteer."""
    tokens = checkpointed(an.tokenize(_samples(spark, folder), "sample_id"))
    return an.tag_ner(tokens, read_table(spark, folder, "gazetteer"), "sample_id").select(
        "sample_id", "idx", "token", "ner"
    )


def annotate(spark: SparkSession, texts: DataFrame, folder: str, out: str) -> DataFrame:
    """Annotate `texts` (``sample_id, text``) and write the token table to `out`."""
    tokens = checkpointed(an.tokenize(texts, "sample_id"))
    tagged = an.tag_pos(tokens, read_table(spark, folder, "lexicon"))
    tagged = an.tag_ner(tagged, read_table(spark, folder, "gazetteer"), "sample_id")
    tagged = an.embed(tagged, read_table(spark, folder, "word_vectors"), VECTOR_DIM)
    tagged.select("sample_id", "idx", "token", "begin", "end", "vector", "pos", "ner").write.parquet(out)
    return spark.read.schema(TOKEN_TABLE).parquet(out)


def annotate_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The full token table: spans, vectors, POS and NER tags, written and returned."""
    return annotate(spark, _samples(spark, folder), folder, f"{fresh_dir(spark, 'tokens')}/tokens")


def train_taggers(spark: SparkSession, folder: str) -> DataFrame:
    """``kind, n_train, n_test, n_correct, accuracy, baseline`` of a part-of-speech and an
    entity tagger learned from the externally tagged documents. Every fifth document is
    kept for testing.

    The run's folder gets both taggers, for later texts, and the samples' tokens with a
    tag of each kind. Without examples every tag is null."""
    run = fresh_dir(spark, "taggers")
    held_out = F.col("doc_id") % 5 == 0
    taggers, reports = {}, []
    for kind in ("pos", "ner"):
        examples = checkpointed(tag_examples(_tagged(spark, folder), f"{kind}_tags"))
        train = examples.where(~held_out)
        taggers[kind] = ChainTagger.learn(train)
        taggers[kind].save(spark, f"{run}/{kind}")
        test = with_tags(examples.where(held_out), {"predicted": taggers[kind]})
        reports.append(score_tagger(train, test).select(F.lit(kind).alias("kind"), "*"))
    tokens = _samples(spark, folder).select("sample_id", an.token_list("text").alias("tokens"))
    tagged = with_tags(tokens, taggers).select("sample_id", F.posexplode(F.arrays_zip("tokens", "pos", "ner")).alias("idx", "t"))
    tagged.select("sample_id", F.col("idx").cast("bigint"), F.col("t.tokens").alias("token"), "t.pos", "t.ner").write.parquet(f"{run}/tokens")
    reports[0].unionByName(reports[1]).write.parquet(f"{run}/report")
    return spark.read.parquet(f"{run}/report")


def _reports(spark: SparkSession, counts: DataFrame, run: str) -> None:
    """Write the side reports derived from stored pair counts."""
    tg.top_pairs(counts, 20).write.parquet(f"{run}/top_pairs")
    tg.filter_pairs(counts, "NNP", ["I-ORG"]).write.parquet(f"{run}/nnp_org")
    tg.filter_pairs(counts, "JJ", ["I-ORG", "I-PER"]).write.parquet(f"{run}/jj_org_per")
    tg.crosstab(counts).write.parquet(f"{run}/crosstab")


def pos_ner_report(spark: SparkSession, folder: str, pairing: str = "cartesian") -> DataFrame:
    """Annotate the samples once, store the POS-by-NER counts, write the top 20, the
    two filtered views and the crosstab, and return the counts. `pairing` is
    'cartesian' (every POS tag of a sample with every entity tag of that sample) or
    'aligned' (the two tags of each token)."""
    if pairing not in ("cartesian", "aligned"):
        raise ValueError("pairing must be 'cartesian' or 'aligned'")
    run = fresh_dir(spark, "pos_ner_report")
    texts = scan_parquet(spark, folder).select("sample_id", "text")
    tokens = annotate(spark, texts, folder, f"{run}/tokens")
    if pairing == "cartesian":
        counts = tg.token_pair_counts(tokens, "sample_id")
    else:
        counts = tokens.groupBy("pos", "ner").agg(F.count(F.lit(1)).alias("count"))
    counts.write.parquet(f"{run}/counts")
    counts = spark.read.schema(COUNT_SCHEMA).parquet(f"{run}/counts")
    _reports(spark, counts, run)
    return counts


def _tagged(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tagged_docs")


def pos_ner_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``pos, ner, count``: every POS tag paired with every NER tag of its row."""
    return tg.pair_counts(_tagged(spark, folder))


def pos_ner_counts_aligned(spark: SparkSession, folder: str) -> DataFrame:
    """``pos, ner, count``: the i-th POS tag with the i-th NER tag."""
    return tg.aligned_pair_counts(_tagged(spark, folder))


def top_tag_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """``rank, pos, ner, count`` for the 20 most frequent pairs."""
    return tg.top_pairs(tg.pair_counts(_tagged(spark, folder)), 20)


def filter_nnp_org(spark: SparkSession, folder: str) -> DataFrame:
    """The (NNP, I-ORG) count row, if that pair occurs."""
    return tg.filter_pairs(tg.pair_counts(_tagged(spark, folder)), "NNP", ["I-ORG"])


def filter_jj_org_per(spark: SparkSession, folder: str) -> DataFrame:
    """The (JJ, I-ORG) and (JJ, I-PER) count rows that occur."""
    return tg.filter_pairs(tg.pair_counts(_tagged(spark, folder)), "JJ", ["I-ORG", "I-PER"])


def tag_pair_report(spark: SparkSession, folder: str, pairing: str = "cartesian") -> DataFrame:
    """Counts over externally tagged documents, stored once, with the side reports
    written from the stored counts; returns the counts. `pairing` is 'cartesian'
    (every POS tag of a row with every NER tag of that row) or 'aligned' (the i-th
    tags of each token)."""
    if pairing not in ("cartesian", "aligned"):
        raise ValueError("pairing must be 'cartesian' or 'aligned'")
    run = fresh_dir(spark, "tag_pair_report")
    counter = tg.pair_counts if pairing == "cartesian" else tg.aligned_pair_counts
    # read with the schema the file declares: only the two tag arrays are used
    tagged = spark.read.parquet(table_path(folder, "tagged_docs"))
    counter(tagged).write.parquet(f"{run}/counts")
    counts = spark.read.schema(COUNT_SCHEMA).parquet(f"{run}/counts")
    _reports(spark, counts, run)
    return counts


def pos_ner_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """The POS-by-NER crosstab of the externally tagged documents."""
    return tg.crosstab(tg.pair_counts(_tagged(spark, folder)))


def tag_pair_associations(spark: SparkSession, folder: str) -> DataFrame:
    """``pos, ner, count, expected, related``: which tags of a token go together more or less
    often than chance. Copies of a tagged document count once."""
    tagged = _tagged(spark, folder).dropDuplicates(["doc_id", "tagger", "tagged_at"])
    return associations(checkpointed(tg.aligned_pair_counts(tagged).where("pos is not null and ner is not null")))


def tagger_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement of the tagger versions on the documents both tagged."""
    return tg.tagger_agreement(_tagged(spark, folder))


def entity_index(spark: SparkSession, folder: str) -> DataFrame:
    """``entity, type, count, documents``: which externally tagged documents mention whom."""
    return tg.entity_index(_tagged(spark, folder))


def validate_tagged_docs(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, tagger, tagged_at, problem`` via a quarantine table."""
    run = fresh_dir(spark, "validate_tagged")
    tagged_doc_problems(_tagged(spark, folder)).write.parquet(f"{run}/quarantine")
    return spark.read.schema("doc_id bigint, tagger string, tagged_at timestamp, problem string").parquet(
        f"{run}/quarantine"
    )
