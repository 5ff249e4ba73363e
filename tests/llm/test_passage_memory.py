"""Comparing passages takes little memory, however much text a task reads."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa

from wordhoard.llm.substring import _compare, _deal


def test_windows_of_a_large_batch_fit_in_150_megabytes():
    r = random.Random(1)
    words = ["".join(r.choices("abcdefghij", k=5)) for _ in range(5000)]
    texts = [" ".join(r.choices(words, k=500)) for _ in range(6000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["key", "text"])
    tracemalloc.start()
    for _ in _deal(50, 13, 6)(iter([batch])):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6


def test_windows_found_once_take_little_memory_when_compared():
    r = random.Random(2)
    words = ["".join(r.choices("abcdefghij", k=5)) for _ in range(5000)]
    texts = [" ".join(r.choices(words, k=500)) for _ in range(3000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["key", "text"])
    dealt = pa.Table.from_batches(_deal(1, 13, 6)(iter([batch])))
    tracemalloc.start()
    assert len(_compare(dealt)) == 0
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50 * 3000 * 488
