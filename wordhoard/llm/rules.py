"""Quality rules: text statistics, fixed base rules and a learned decision list.

The list is grown by sequential covering. Each rule is a conjunction of thresholds on
the statistics that picks out bad documents; it is grown on one part of a labelled
sample, pruned on the other, and kept while it is right often enough. The rules become
one ordered conditional expression that Spark evaluates on every row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordhoard.llm.attach import attach_from_text
from wordhoard.llm.labelled import labelled_texts
from wordhoard.llm.words import Texts, mix, text_blocks, window_hashes, word_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")
_BYTES = np.arange(256)
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_MARK = np.isin(_BYTES, list(b"!?.,;:"))
_CHAR = ((_BYTES & 0xC0) != 0x80) & ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_CLASSES = (_CHAR.astype(np.uint8), _SYMBOL.astype(np.uint8), _UPPER.astype(np.uint8), _MARK.astype(np.uint8))


def _repeated_words(block: Texts) -> np.ndarray:
    """Per text: words inside 3-word windows that the text has at least twice."""
    texts, n = len(block.bounds) - 1, len(block.start)
    text = np.repeat(np.arange(texts), np.diff(block.first))
    if n < 3:
        return np.zeros(texts, np.int64)
    key = window_hashes(word_hashes(block.data, block.start, block.end), 3)
    key = mix(key + text[: n - 2].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    at = np.flatnonzero(text[: n - 2] == text[2:])
    order = at[np.argsort(key[at])]
    same = np.diff(key[order]) == 0
    again = order[np.r_[False, same] | np.r_[same, False]] if len(order) else order
    covered = np.zeros(n, bool)
    for j in range(3):
        covered[again + j] = True
    return np.bincount(text[covered], minlength=texts)


def _count(column: pa.Array) -> list[np.ndarray]:
    parts = []
    for block in text_blocks(column):
        chars, symbols, upper, marks = (
            np.add.reduceat(c[block.data], block.bounds[:-1], dtype=np.int64) for c in _CLASSES
        )
        raw = block.data.tobytes()
        copies = []
        for a, b in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist()):
            lines = [x for x in raw[a : b - 1].split(b"\n") if x and not x.isspace()]
            copies.append(len(lines) - len(set(lines)))
        parts.append([np.diff(block.first), chars, symbols, np.array(copies), _repeated_words(block), upper, marks])
    return [np.concatenate(x).astype(np.int64) for x in zip(*parts)] if parts else [np.empty(0, np.int64)] * len(COUNTS)


def text_statistics(docs: DataFrame, text: str = "text", name: str = "counts") -> DataFrame:
    """`docs` with a struct column `name` of these counts over the whole text (null
    counts as empty): n_words; word_chars, the characters in words; n_symbols, those of
    ``#*$%&|<>``; n_dup_lines, lines with a word that equal an earlier line;
    n_repeat_words, words in 3-word windows that occur twice or more; n_upper, A to Z;
    n_marks, punctuation marks."""

    def counts(column: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(x) for x in _count(column)], list(COUNTS))

    return attach_from_text(docs, text, name, f"struct<{', '.join(f'{c}: bigint' for c in COUNTS)}>", counts)


FEATURES = {
    "symbols per character": ("n_symbols", "word_chars"),
    "capitals per character": ("n_upper", "word_chars"),
    "marks per character": ("n_marks", "word_chars"),
    "characters per word": ("word_chars", "n_words"),
    "repeated words": ("n_repeat_words", "n_words"),
    "repeated lines per word": ("n_dup_lines", "n_words"),
}
Condition = tuple[str, str, float]  # feature, ">" or "<=", threshold


def base_failed(counts: str = "counts") -> Column:
    """Too short to judge, or mostly repetition."""
    n = F.col(f"{counts}.n_words")
    return (n < 50) | (100 * F.col(f"{counts}.n_repeat_words") > 50 * n)


def _holds(rule: list[Condition], x: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(x.values()))), bool)
    for feature, sign, limit in rule:
        out &= x[feature] > limit if sign == ">" else x[feature] <= limit
    return out


def _grow(x: dict[str, np.ndarray], bad: np.ndarray, most: int = 4) -> list[Condition]:
    """Add the threshold with the largest information gain until no good row is left."""
    rule: list[Condition] = []
    held = np.ones(len(bad), bool)
    while len(rule) < most and (held & ~bad).any() and (held & bad).any():
        before = np.log2((held & bad).sum() / held.sum())
        best: tuple[float, Condition | None] = (1e-9, None)
        for feature, values in x.items():
            for limit in np.unique(np.quantile(values[held], np.linspace(0.01, 0.99, 50))):
                above = held & (values > limit)
                for sign, side in ((">", above), ("<=", held & ~above)):
                    hits = (side & bad).sum()
                    if hits:
                        gain = hits * (np.log2(hits / side.sum()) - before)
                        best = max(best, (gain, (feature, sign, float(limit))), key=lambda b: b[0])
        if best[1] is None:
            break
        rule.append(best[1])
        held &= _holds([best[1]], x)
    return rule


def learn_decision_list(x: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, most: int = 12) -> list[list[Condition]]:
    """Ordered rules that pick out bad rows. Two rows in three grow a rule; the third
    prunes it to the prefix with the best balance of hits over misses, and ends the
    list at a rule that is right less often than `precision`."""
    rules: list[list[Condition]] = []
    left = np.ones(len(bad), bool)
    test = np.arange(len(bad)) % 3 == 2
    while len(rules) < most and (left & bad & ~test).any():
        grow, prune = left & ~test, left & test
        rule = _grow({k: v[grow] for k, v in x.items()}, bad[grow])

        def worth(r: list[Condition]) -> float:
            held = _holds(r, x) & prune
            return ((held & bad).sum() - (held & ~bad).sum()) / max(held.sum(), 1)

        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=[])
        held = _holds(rule, x) & left if rule else np.zeros(len(bad), bool)
        if not held.any() or (held & bad).sum() < max(3, precision * held.sum()):
            break
        rules.append(rule)
        left &= ~held
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 6000) -> list[list[Condition]]:
    """Learn the list from at most `rows` labelled documents, none of them held out. Only
    their counts reach the driver, so the texts may have any length."""
    counted = text_statistics(labelled_texts(docs, labels, label, rows)).where(~base_failed())
    sample = counted.orderBy(F.xxhash64("doc_id"), "doc_id", "counts").select("label", "counts.*").limit(rows).collect()
    x = {
        k: np.array([r[a] / max(r[b], 1) for r in sample], float) for k, (a, b) in FEATURES.items()
    }
    return learn_decision_list(x, np.array([r["label"] == 0 for r in sample], bool))


def verdict(rules: list[list[Condition]], counts: str = "counts") -> Column:
    """False where the first rule that holds rejects, true where none does."""
    ratio = {k: F.col(f"{counts}.{a}") / F.greatest(F.col(f"{counts}.{b}"), F.lit(1)) for k, (a, b) in FEATURES.items()}
    out = None
    for rule in rules:
        held = F.lit(True)
        for feature, sign, limit in rule:
            held = held & (ratio[feature] > limit if sign == ">" else ratio[feature] <= limit)
        out = F.when(held, False) if out is None else out.when(held, False)
    return F.lit(True) if out is None else out.otherwise(True)
