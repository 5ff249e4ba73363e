"""How many tokens every prefix of a text has, kept so that later questions about cutting
a text or fitting a budget need no tokenizer.

The tokens of a prefix follow from those of shorter ones. A byte-pair encoding is right
exactly if every two neighbouring tokens are what their own letters encode to, so for
each position there is one last token that fits the last token where it starts. Texts
repeat their words, so each word's counts are worked out once and laid end to end."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wordhoard.llm.attach import attach_from_text

#: The characters with the Unicode property White_Space.
_SPACE = "\t-\r \x85\xa0  -     　"
#: The tokenizer never looks across the end of a word, so white space and the word after
#: it are encoded alike wherever they stand.
_WORDS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_LEADING = re.compile(f"[{_SPACE}]*")
#: Words of these characters can be cut into parts here, as the tokenizer cuts them.
_LETTERS = re.compile(" ?[A-Za-z]+")
_PLAIN = re.compile("[\t\n ]?[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+| ?[!-/:-@[-`{-~]+|[\t\n]")
#: Endings that are cut off a word whole. Before its last letter is there, such an ending
#: is an apostrophe and a letter, a token each.
_ENDINGS = {"'re", "'ve", "'ll"}


class PrefixCounts(dict):
    """Numbers words as they are first met and keeps the counts of their prefixes."""

    def __init__(self, tokenizer: str, most: int = 400_000) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.cut = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = self.tokenizer.model.tokenize
        self.most = most
        added = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        longest = sorted(added, key=len, reverse=True)
        self.added = re.compile("(" + "|".join(map(re.escape, longest)) + ")") if longest else None
        self.tokens = ahocorasick.Automaton()
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            if len(self.merge(token)) == 1:
                self.tokens.add_word(token, (i, len(token)))
        self.tokens.make_automaton()
        self.pairs: dict[int, bool] = {}
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in own]
        self.letters = {b: 256 + i for i, b in enumerate(rest)}  # printable stand-ins for the other bytes
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.parts: dict[str, array] = {}
        self.new, self.new_sizes = array("i"), []  # of words met since the arrays were last extended
        self.flat, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64)

    def _fit(self, left: int, right: int) -> bool:
        """Whether two tokens are what their letters encode to."""
        if len(self.pairs) > 5 * self.most:
            self.pairs.clear()
        name = self.tokenizer.id_to_token
        ids = self.merge(name(left) + name(right))
        fit = self.pairs[left << 32 | right] = len(ids) == 2 and ids[0].id == left
        return fit

    def _part(self, letters: str) -> array:
        """Tokens of every prefix of a part that the tokenizer merges as a whole."""
        found = self.parts.get(letters)
        if found:
            return found
        counts, last, known = array("i", bytes(4 * len(letters))), array("q", bytes(8 * len(letters))), self.pairs.get
        for end, (token, size) in self.tokens.iter(letters):
            if not counts[end]:
                if size > end:
                    counts[end], last[end] = 1, token
                    continue
                before = end - size
                fit = known(last[before] << 32 | token)
                if fit or (fit is None and self._fit(last[before], token)):
                    counts[end], last[end] = counts[before] + 1, token
        if letters in _ENDINGS:
            counts[1] = 2
        self.parts[letters] = counts
        return counts

    def _word(self, word: str) -> array:
        """Tokens of every prefix of white space and the word after it."""
        if _LETTERS.fullmatch(word):
            return self._part(word.replace(" ", "Ġ"))
        if _PLAIN.fullmatch(word):
            parts = [p.encode().decode("latin-1").translate(self.letters) for p in _PARTS.findall(word)]
        else:
            parts = [letters for letters, _ in self.cut(word)]
        counts, total = array("i"), 0
        for letters in parts:
            counts.extend([total + n for n in self._part(letters)])
            total = counts[-1]
        if not word.isascii():  # letters stand for bytes: keep the last one of each character
            after = np.frombuffer(word.encode()[1:] + b" ", np.int8)
            counts = array("i", np.frombuffer(counts, np.int32)[after >= -64].tobytes())
        space = _LEADING.match(word).end()
        if 1 < space < len(word):  # until a word follows, its last space belongs to the others
            counts[space - 1] = self._word(word[:space])[-1]
        return counts

    def __missing__(self, word: str) -> int:
        counts = self._word(word)
        self.new.extend(counts)
        self.new_sizes.append(len(counts))
        self[word] = at = len(self)
        return at

    def _plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self) > self.most or len(self.flat) > 50 * self.most:
            self._forget()
        words, bounds = [], [0]
        for text in texts:
            words += _WORDS.findall(text)
            bounds.append(len(words))
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        self.flat = np.concatenate([self.flat, np.array(self.new, np.int32)])
        self.sizes = np.concatenate([self.sizes, np.array(self.new_sizes, np.int64)])
        self.new, self.new_sizes = array("i"), []
        ends = np.cumsum(self.sizes)
        size, last = self.sizes[at], ends[at] - 1
        tokens = np.r_[0, np.cumsum(self.flat[last])]
        letters = np.r_[0, np.cumsum(size)]
        before = tokens[:-1] - np.repeat(tokens[bounds[:-1]], np.diff(bounds))
        counts = self.flat[np.arange(letters[-1]) + np.repeat(last + 1 - size - letters[:-1], size)]
        return counts + np.repeat(before, size).astype(np.int32), letters[bounds]

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The counts of all prefixes of all texts, end to end, and where each text begins."""
        if not self.added or not any(map(self.added.search, texts)):
            return self._plain(texts)
        # An added token is ordinary text until its last letter is there. Then it is one
        # token, and what follows is encoded like a text of its own.
        pieces, owner, marks = [], [], []
        for i, text in enumerate(texts):
            parts = self.added.split(text)
            for own, mark in zip(parts[::2], [*parts[1::2], ""]):
                pieces.append(own + mark[:-1])
                owner.append(i)
                marks.append((len(own), bool(mark)))
        counts, bounds = self._plain(pieces)
        found = [[] for _ in texts]
        total = [0] * len(texts)
        for i, (own, marked), start, end in zip(owner, marks, bounds[:-1], bounds[1:]):
            found[i].append(counts[start:end] + np.int32(total[i]))
            if marked:
                total[i] += 1 + (int(counts[start + own - 1]) if own else 0)
                found[i].append(np.array([total[i]], np.int32))
        joined = [np.concatenate(x) for x in found]
        return np.concatenate(joined), np.r_[0, np.cumsum([len(x) for x in joined])]


@lru_cache(maxsize=1)
def _prefix_counts(tokenizer: str) -> PrefixCounts:
    """The words of a tokenizer; a worker process keeps them from one task to the next."""
    return PrefixCounts(tokenizer)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", name: str = "prefix_tokens") -> DataFrame:
    """`docs` with an array column `name`, which replaces one of that name: element i is the
    number of tokens of the text's first i characters, counted from 1.

    `tokenizer` is the path of a tokenizers file for byte-level byte-pair encoding. Counts
    are those of the library without tokens added at either end; added tokens written
    inside a text count as one. Null and empty texts have an empty array, an empty table
    stays empty, and repeated rows are counted one by one."""
    rules = Path(tokenizer).read_text(encoding="utf-8")

    def work(texts: pa.Array) -> pa.Array:
        counts, bounds = _prefix_counts(rules).of([x or "" for x in texts.to_pylist()])
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(counts, pa.int32()))

    return attach_from_text(docs, text, name, "array<int>", work)


def tokens_in(name: str = "prefix_tokens", characters: Column | int | None = None) -> Column:
    """Tokens of a text's first `characters` characters; of the whole text if that is None
    or more than there are."""
    counts = F.col(f"`{name}`")
    size = F.size(counts)
    at = size if characters is None else F.least(F.lit(characters) if isinstance(characters, int) else characters, size)
    return F.coalesce(F.try_element_at(counts, F.when(at > 0, at)), F.lit(0)).cast("bigint")


def characters_within(budget: int, name: str = "prefix_tokens") -> Column:
    """The most characters that a text can be cut to so that it has at most `budget`
    tokens. Counts can fall as a word grows, so the last such place counts."""
    fits = F.transform(F.col(f"`{name}`"), lambda count, i: F.when(count <= budget, i + 1))
    return F.coalesce(F.array_max(fits), F.lit(0)).cast("bigint")
