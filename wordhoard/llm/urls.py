"""URL filters: host and path rules first, a learned verdict for the rest.

Where no rule fits, gradient-boosted trees decide from how the URL looks: its length,
depth, share of digits, entropy, number of parameters, hyphens in the host, and how often
URLs with the same last host label are blocked. They learn from labelled URLs."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordhoard.sources.workspace import checkpointed

FEATURES = ["chars", "depth", "digits", "entropy", "parameters", "labels", "hyphens", "suffix_blocked"]
Rule = tuple[str, str]  # "allow" or "block", host and path


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower
    case; empty for a null URL or one without ``://``."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(_rest(url), "^[^/?#]*", 0), capitals, capitals.lower())


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_rest(url), "^[^/?#]*([^?#]*)", 1)


def _rest(url: str) -> Column:
    at = F.instr(F.col(url), "://")
    return F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")


def match_rules(rules: list[Rule], host: str = "host", path: str = "path") -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; null where none fits. A rule fits its
    host and all subdomains if the path starts with the rule's."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((F.col(host) == name) | F.col(host).endswith(f".{name}")) & F.col(path).startswith(slash + rest)
        text, verdict = F.when(fits, rule).otherwise(text), F.when(fits, action).otherwise(verdict)
    return text, verdict


def lexical_features(urls: DataFrame, url: str = "url") -> DataFrame:
    """`urls`, which has ``host`` and ``path``, with the features but the last."""
    u = F.substring(F.coalesce(F.col(url), F.lit("")), 1, 1 << 30)
    n = F.greatest(F.length(u), F.lit(1))
    letters = F.split(u, "")

    def bits(c: Column) -> Column:
        share = F.greatest(n - F.length(F.replace(u, c, F.lit(""))), F.lit(1)) / n
        return -share * F.log2(share)

    entropy = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total + F.when(c == "", 0.0).otherwise(bits(c)))
    return urls.withColumns({
        "chars": F.length(u).cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "digits": F.regexp_count(u, F.lit("[0-9]")) / n,
        "entropy": entropy,
        "parameters": F.regexp_count(u, F.lit("[?&][^=&#]*=")).cast("double"),
        "labels": F.regexp_count("host", F.lit("[^.]+")).cast("double"),
        "hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
        "suffix": F.element_at(F.split("host", "[.]"), -1),
    })


def label_by_terms(urls: DataFrame, terms: list[str], url: str = "url") -> DataFrame:
    """``url, label`` of every distinct URL: 1 if a word of its host is one of `terms`."""
    found = urls.select(F.col(url).cast("string").alias("url")).where("url is not null").distinct()
    return found.select("url", F.arrays_overlap(F.split(url_host("url"), "[.-]"), F.array(*map(F.lit, terms))).cast("int").alias("label"))


def judge_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame, key: str = "page_id", url: str = "url", rows: int = 50_000, trees: int = 10) -> DataFrame:
    """``key, host, path, rule, verdict, block_score`` of every row: the longest fitting
    rule's verdict, or that of the trees. These learn from at most `rows` of the
    `labelled` URLs (``url, label``; 1: block), chosen by a hash of the URL. Unless both
    labels are among them, the trees cannot learn and all URLs without a rule are
    allowed. Null URLs have an empty host and path."""
    parts = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"))
    text, verdict = match_rules(rules)
    ruled = parts.withColumns({"host": url_host("url"), "path": url_path("url")}).withColumns({"rule": text, "ruled": verdict})
    known = labelled.select("url", F.col("label").cast("double").alias("label")).where("url is not null and label in (0, 1)")
    known = known.orderBy(F.xxhash64("url"), "url").limit(rows).withColumns({"host": url_host("url"), "path": url_path("url")})
    known = checkpointed(lexical_features(known))
    suffixes = known.groupBy("suffix").agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_blocked"))

    def featured(found: DataFrame) -> DataFrame:
        return found.join(F.broadcast(suffixes), "suffix", "left").fillna(0.5, ["suffix_blocked"])

    judged, score = ruled, F.lit(0.0)
    if known.select("label").distinct().count() == 2:
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        model = GBTClassifier(maxIter=trees, maxDepth=3, seed=11).fit(assembler.transform(featured(known)))
        judged = model.transform(assembler.transform(featured(lexical_features(ruled))))
        score = vector_to_array("probability")[1]
    learned = F.when(score > 0.5, "block").otherwise("allow")
    return judged.select(F.col("key").alias(key), "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), score.alias("block_score"))


def accuracy_on_new_hosts(labelled: DataFrame) -> DataFrame:
    """``label, n_urls, n_right`` on a fifth of the hosts, chosen by hash, after learning
    from the URLs of the other hosts only."""
    new = F.pmod(F.xxhash64(url_host("url")), F.lit(5)) == 0
    judged = judge_urls(labelled.where(new), [], labelled.where(~new), key="url")
    right = (F.col("verdict") == "block") == (F.col("label") == 1)
    return labelled.where(new).join(judged, "url").groupBy("label").agg(F.count("*").alias("n_urls"), F.count_if(right).alias("n_right"))
