"""Turning texts into tokens takes little memory, however many texts a task reads."""

from __future__ import annotations

import os
import random
import tracemalloc
from pathlib import Path

import pyarrow as pa

from wordhoard.llm.packing import _tokenize


def test_a_large_batch_is_tokenized_in_40_megabytes():
    r = random.Random(1)
    words = ["".join(r.choices("abcdefghij", k=5)) for _ in range(5000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array([" ".join(r.choices(words, k=500)) for _ in range(2000)])], ["key", "text"])
    rules = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    tracemalloc.start()
    assert sum(len(b) for b in _tokenize(rules, 2, 60_000)(iter([batch]))) == 2000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6
