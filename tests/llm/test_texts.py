import pyarrow as pa

from ridelake.llm.texts import slices


def test_slices_hold_all_rows_in_order_and_bounded_texts():
    texts = ["a" * n for n in (3, 0, 9, 1, 1, 50, 2)] + [None, "é"]
    batches = [pa.RecordBatch.from_pydict({"text": pa.array(t, pa.string())}) for t in (texts, [], texts[:1])]
    found = [s["text"].to_pylist() for s in slices(iter(batches), "text", 10)]
    assert [t for s in found for t in s] == texts + texts[:1]
    assert all(s and (len(s) == 1 or sum(len(t or "") for t in s[:-1]) <= 10) for s in found)
