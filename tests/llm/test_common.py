import tracemalloc

import pyarrow as pa
import pytest

from martkit.llm import pieces
from martkit.llm.common import small_batches


def test_small_batches_keep_all_rows_in_order():
    texts = ["a" * 30, None, "b" * 80, "", "c" * 500, "d", None, "é" * 40]
    batch = pa.RecordBatch.from_pydict({"id": list(range(8)), "text": texts})
    parts = list(small_batches(iter([batch.slice(1), batch.slice(0, 0), batch]), 1, 100))
    assert [i for p in parts for i in p.column(0).to_pylist()] == [*range(1, 8), *range(8)]
    assert [t for p in parts for t in p.column(1).to_pylist()] == [*texts[1:], *texts]
    assert all(sum(len((t or "").encode()) for t in p.column(1).to_pylist()[1:]) < 100 for p in parts)
