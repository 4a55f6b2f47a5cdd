"""Removing passages that already stand in an earlier document, byte by byte, with suffix arrays.

A passage is any string of 50 bytes. The 16-byte string with the smallest hash inside it is its anchor: equal passages
have the same anchor at the same place, so texts are cut into short segments by anchor and only those whose anchor occurs
in several documents are looked at again. A task gets all segments of many anchors, written one below the other so that
their anchors stand in the same columns, and sorts their suffixes column by column from the right: each column is put in
front of the suffixes sorted so far. Neighbouring suffixes with a common prefix of 50 bytes are the same passage, which
the smallest doc_id owns.

Texts are dealt to blocks of a few megabytes. A block first sends short fingerprints of its anchors and hears which of
them others hold too, then sends the segments that are left, packed, and last hears what goes from its texts. The steps
share one shuffle of the texts.

Where a passage is very common, the segments at its edges differ from text to text, so an anchor's segments would grow
with the corpus. Such segments are cut into single passages, which are spread by their own hash, and a block sends a
passage only from the smallest doc_id that holds it there: what the others hold goes in any case.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoshelf.llm.common import read_documents

PASSAGE = 50
GRAM = 16  # bytes of an anchor
SPREAD = PASSAGE - GRAM + 1
WIDTH = SPREAD - 1 + PASSAGE  # columns of segments whose anchors stand below each other
MOST_SEGMENTS = 2000  # of an anchor that are sorted together

BLOCK_BYTES = 4 << 20  # of text that is looked at together
SLICE_BYTES = 1 << 18  # of text that is hashed at once
PACKED_ROWS = 150_000
ODD = np.uint64(0x9E3779B97F4A7C15)

SEGMENTS = "anchor long, common boolean, doc_id long, block int, place int, lead int, gone int, segment binary"
SPANS = "block int, first binary, past binary"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def anchors(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor's hash, first passage, number of passages, bytes before the anchor) of the segments of texts in a row."""
    if len(data) < PASSAGE:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    grams, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < GRAM:
        grams = grams[:-width] * (ODD + np.uint64(2 * width)) + grams[width:]
        grams ^= grams >> np.uint64(29)
        width *= 2
    grams *= np.uint64(0xD6E8FEB86659FD93)
    least, width = grams, 1
    while width * 2 <= SPREAD:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < SPREAD:
        rest = SPREAD - width
        least = np.minimum(least[:-rest], least[rest:])
    text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    whole = text[: len(least)] == text[PASSAGE - 1 :]
    here = grams[: len(least)] == least  # the passage begins with its anchor, so the next one has another
    edge = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | here[:-1] | (whole[1:] != whole[:-1])))
    past = np.append(edge[1:], len(least))
    edge, past = edge[whole[edge]], past[whole[edge]]
    value, anchor = least[edge], past - 1
    away = np.flatnonzero(~here[anchor])
    while len(away):
        anchor[away] += 1
        away = away[grams[anchor[away]] != value[away]]
    return value * ODD, edge, past - edge, anchor - edge


class Block:
    """The texts of a block in a fixed order, one after the other."""

    def __init__(self, table: pa.Table):
        table = table.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.ids = table["doc_id"]
        texts = table["text"].combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        self.ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        flat = texts.buffers()[2]
        self.data = np.frombuffer(flat, np.uint8)[self.ends[0] : self.ends[-1]] if flat else np.zeros(0, np.uint8)
        self.ends = self.ends - self.ends[0]

    def segments(self) -> tuple[np.ndarray, ...]:
        """The segments of all texts with a doc_id: :func:`anchors` and the doc_id."""
        known = len(self.ids) - self.ids.null_count  # rows without one come last
        ids = self.ids.slice(0, known).to_numpy()
        found, at = [anchors(self.data[:0], self.ends[:0])], 0
        while at < known:
            past = min(max(int(np.searchsorted(self.ends, self.ends[at] + SLICE_BYTES)), at + 1), known)
            value, begin, *rest = anchors(self.data[self.ends[at] : self.ends[past]], np.diff(self.ends[at : past + 1]))
            found.append((value, begin + self.ends[at], *rest))
            at = past
        value, begin, starts, lead = map(np.concatenate, zip(*found))
        return value, begin, starts, lead, ids[np.searchsorted(self.ends[: known + 1], begin, "right") - 1] if known else begin


def _fingerprints(bits: int):
    """For each bucket of anchors the sorted fingerprints in a block; counts are negative if several texts hold one."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        value, _, _, _, doc_id = Block(table).segments()
        value >>= np.uint64(32 - bits)
        order = np.argsort(value, kind="stable")  # doc_ids ascend in a block
        value, doc_id = value[order], doc_id[order]
        new = np.flatnonzero(np.append(True, value[1:] != value[:-1])[: len(value)])
        past = np.append(new[1:], len(value))[: len(new)]
        n = np.where(doc_id[new] < doc_id[past - 1], new - past, past - new).astype(np.int32)
        bucket, short = (value[new] >> np.uint64(32)).astype(np.int32), value[new].astype(np.uint32)
        at = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)])
        ends = np.append(at[1:], len(bucket))[: len(at)]
        return pa.table({
            "bucket": pa.array(bucket[at], pa.int32()), "block": pa.array([key[0].as_py()] * len(at), pa.int32()),
            "short": pa.array([short[a:b].tobytes() for a, b in zip(at, ends)], pa.binary()),
            "n": pa.array([n[a:b].tobytes() for a, b in zip(at, ends)], pa.binary()),
        })
    return run


def _judged(most_segments: int):
    """For each fingerprint of each block: 0 if a single text holds it, 1 if several do, 2 if it is common."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint32) for x in table["short"].to_pylist()]
        short, n = np.concatenate(parts), np.concatenate([np.frombuffer(x, np.int32) for x in table["n"].to_pylist()])
        order = np.argsort(short, kind="stable")
        new = np.flatnonzero(np.append(True, short[order[1:]] != short[order[:-1]]))
        sizes, n = np.diff(np.append(new, len(short))), n[order]
        verdict = ((sizes > 1) | (n[new] < 0)).astype(np.uint8)
        verdict[(np.add.reduceat(np.abs(n).astype(np.int64), new) > most_segments) & (verdict > 0)] = 2
        state = np.empty(len(short), np.uint8)
        state[order] = np.repeat(verdict, sizes)
        ends = np.cumsum([len(p) for p in parts])
        return pa.table({
            "block": table["block"], "bucket": table["bucket"],
            "state": pa.array([state[e - len(p) : e].tobytes() for p, e in zip(parts, ends)], pa.binary()),
        })
    return run


def _binary(data: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The strings of ``data`` that start at ``begin``."""
    ends = np.append(0, np.cumsum(sizes))
    out = np.empty(ends[-1], np.uint8)
    for i in range(0, len(sizes), 10_000):  # an index of every byte takes eight times the strings themselves
        n, a, b = sizes[i : i + 10_000], ends[i], ends[min(i + 10_000, len(sizes))]
        out[a:b] = data[np.repeat(begin[i : i + 10_000] - ends[i : i + len(n)], n) + np.arange(a, b)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(out)])


def _segment_rows(block: int, common: bool, anchor, doc_id, place, lead, gone, segment) -> pa.Table:
    n = len(place)
    return pa.table({
        "anchor": pa.array(anchor.view(np.int64)), "common": pa.array(np.full(n, common)), "doc_id": pa.array(doc_id.astype(np.int64)),
        "block": pa.array(np.full(n, block, np.int32)), "place": pa.array(place.astype(np.int32)), "lead": pa.array(lead.astype(np.int32)),
        "gone": pa.array(gone.astype(np.int32)), "segment": segment,
    })


def _common_passages(block: int, data: np.ndarray, begin, starts, lead, doc_id) -> Iterator[pa.Table]:
    """Passages of common anchors, each from the smallest doc_id that holds it in the block, and what goes from the others."""
    step = np.arange(starts.sum()) - np.repeat(np.cumsum(starts) - starts, starts)
    place, lead, doc_id = np.repeat(begin, starts) + step, np.repeat(lead, starts) - step, np.repeat(doc_id, starts)
    key = np.zeros(len(place), np.uint64)
    for i in range(PASSAGE):
        key = (key + data[place + i] + np.uint64(1)) * ODD
        key ^= key >> np.uint64(31)
    order = np.lexsort((doc_id, key))
    place, lead, doc_id, key = place[order], lead[order], doc_id[order], key[order]
    same = key[1:] == key[:-1]
    for i in range(PASSAGE):
        same &= data[place[1:] + i] == data[place[:-1] + i]
    new = np.flatnonzero(np.append(True, ~same))
    first = np.repeat(doc_id[new], np.diff(np.append(new, len(place)))) == doc_id
    n = np.full(first.sum(), PASSAGE)
    yield _segment_rows(block, True, key[first] * ODD, doc_id[first], place[first], lead[first], n * 0, _binary(data, place[first], n))
    order = np.argsort(place[~first])
    place, doc_id = place[~first][order], doc_id[~first][order]
    new = np.flatnonzero(np.append(True, np.diff(place) > 1)[: len(place)])
    gone = np.diff(np.append(new, len(place))) + PASSAGE - 1
    place, none = place[new], np.zeros(len(new), np.int64)
    yield _segment_rows(block, True, (place + block).astype(np.uint64) * ODD, doc_id[new], place, none, gone, _binary(data, none, none))


def _shared(bits: int):
    def run(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        number, found = key[0].as_py(), Block(texts)
        value, begin, starts, lead, doc_id = found.segments()
        _, index = np.unique(value >> np.uint64(32 - bits), return_inverse=True)
        state = np.frombuffer(b"".join(answers.sort_by("bucket")["state"].to_pylist()), np.uint8)[index]
        at = state == 1
        sizes = starts[at] + PASSAGE - 1
        rows = [_segment_rows(number, False, value[at], doc_id[at], begin[at], lead[at], sizes * 0, _binary(found.data, begin[at], sizes))]
        at = np.flatnonzero(state == 2)
        for part in np.array_split(at, len(at) // 20_000 + 1) if len(at) else ():
            rows += _common_passages(number, found.data, begin[part], starts[part], lead[part], doc_id[part])
        return pa.concat_tables(rows)
    return run


def _packed(buckets: int):
    """Rows of one bucket of anchors packed into one binary value, as far as a task has gathered them."""
    def pack(rows: pa.Table) -> pa.RecordBatch:
        bucket = (rows["anchor"].to_numpy().view(np.uint64) >> np.uint64(32)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        rows, bucket = rows.drop(["anchor", "common"]).take(order).combine_chunks(), bucket[order].astype(np.int32)
        new = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        values = []
        for a, b in zip(new, np.append(new[1:], len(bucket))):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(rows.slice(a, b - a))
            values.append(sink.getvalue().to_pybytes())
        return pa.record_batch({"bucket": pa.array(bucket[new]), "rows": pa.array(values, pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                n += batch.num_rows
            if n >= PACKED_ROWS:
                yield pack(pa.Table.from_batches(held))
                held, n = [], 0
        if held:
            yield pack(pa.Table.from_batches(held))
    return run


def repeated_starts(flat: np.ndarray, begin: np.ndarray, sizes: np.ndarray, lead: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each segment of ``flat`` and column, whether a passage starts there that a smaller one of ``owners`` holds.

    ``lead`` bytes stand before the anchor of a segment; anchors begin in column ``SPREAD - 1``.
    """
    left = SPREAD - 1 - lead
    rows = np.zeros((len(begin), WIDTH + 4), np.uint8)  # whole words
    for column in range(WIDTH):
        at = column - left
        inside = np.flatnonzero((at >= 0) & (at < sizes))
        rows[inside, column] = flat[begin[inside] + at[inside]]
    found = np.zeros((len(begin), SPREAD + 1), bool)
    order = np.arange(len(begin))
    for column in range(WIDTH - 1, -1, -1):
        order = order[np.argsort(rows[order, column], kind="stable")]
        if column >= SPREAD:
            continue
        at = column - left
        here = order[((at >= 0) & (at <= sizes - PASSAGE))[order]]
        if len(here) < 2:
            continue
        new = np.zeros(len(here), bool)
        new[0] = True
        for byte in (*range(0, PASSAGE - 8, 8), PASSAGE - 8):
            word = np.ndarray(len(rows), np.uint64, rows, column + byte, (rows.shape[1],))[here]
            new[1:] |= word[1:] != word[:-1]
        start = np.flatnonzero(new)
        least = np.minimum.reduceat(owners[here], start)
        found[here, column] = np.repeat(least, np.diff(np.append(start, len(here)))) < owners[here]
    return found


def _spans(key: tuple, table: pa.Table) -> pa.Table:
    """What goes from each block's texts, judged by the segments of a bucket."""
    rows = pa.concat_tables([pa.ipc.open_stream(x.as_buffer()).read_all() for x in table["rows"]]).combine_chunks()
    doc_id, block, place, lead, gone = (rows[c].to_numpy() for c in ("doc_id", "block", "place", "lead", "gone"))
    segment = rows["segment"].combine_chunks()
    segment = segment.chunk(0) if isinstance(segment, pa.ChunkedArray) else segment
    ends = np.frombuffer(segment.buffers()[1], np.int32)[segment.offset : segment.offset + len(segment) + 1].astype(np.int64)
    flat = np.frombuffer(segment.buffers()[2] or b"", np.uint8)
    open_, known = np.flatnonzero(gone == 0), np.flatnonzero(gone)
    starts = repeated_starts(flat, ends[open_], np.diff(ends)[open_], lead[open_], doc_id[open_])
    edges = np.flatnonzero(np.diff(np.append(False, starts.ravel())))  # the last column is always empty
    which, column = edges[::2] // starts.shape[1], edges[::2] % starts.shape[1]
    which, first = open_[which], place[open_[which]] + column - (SPREAD - 1 - lead[open_[which]])
    past = first + edges[1::2] - edges[::2] + PASSAGE - 1
    block = np.append(block[which], block[known])
    first, past = np.append(first, place[known]), np.append(past, place[known] + gone[known])
    order = np.argsort(block, kind="stable")
    block, first, past = block[order], first[order].astype(np.int32), past[order].astype(np.int32)
    new = np.flatnonzero(np.append(True, block[1:] != block[:-1])[: len(block)])
    ends = np.append(new[1:], len(block))[: len(new)]
    return pa.table({
        "block": pa.array(block[new], pa.int32()), "first": pa.array([first[a:b].tobytes() for a, b in zip(new, ends)], pa.binary()),
        "past": pa.array([past[a:b].tobytes() for a, b in zip(new, ends)], pa.binary()),
    })


def _cut(texts: pa.Table, spans: pa.Table) -> pa.Table:
    found = Block(texts)
    first, past = (np.frombuffer(b"".join(spans[c].to_pylist()), np.int32).astype(np.int64) for c in ("first", "past"))
    order = np.argsort(first, kind="stable")
    first, past = first[order], np.maximum.accumulate(past[order])
    text = np.searchsorted(found.ends, first, "right") - 1
    new = np.flatnonzero(np.append(True, (first[1:] > past[:-1]) | (text[1:] != text[:-1]))[: len(first)])
    first, past, text = first[new], past[np.append(new[1:], len(past))[: len(new)] - 1], text[new]
    n = len(found.ids)
    removed, count = np.zeros(n, np.int64), np.bincount(text, minlength=n)
    np.add.at(removed, text, past - first)
    digests, spans_before = [], np.append(0, np.cumsum(count))
    for i in range(n):
        kept, at = hashlib.sha256(), found.ends[i]
        for a, b in zip(first[spans_before[i] : spans_before[i + 1]], past[spans_before[i] : spans_before[i + 1]]):
            kept.update(found.data[at:a])
            at = b
        kept.update(found.data[at : found.ends[i + 1]])
        digests.append(kept.hexdigest())
    return pa.table({
        "doc_id": found.ids, "n_bytes": pa.array(np.diff(found.ends)), "n_removed": pa.array(removed),
        "n_spans": pa.array(count.astype(np.int64)), "kept_sha256": pa.array(digests, pa.string()),
    })


def text_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """``docs(doc_id, text)`` dealt to numbered blocks of about ``BLOCK_BYTES``, and the number of blocks."""
    blocks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"), block.alias("block"))
    return texts.repartition(blocks // 2 + 1, "block"), blocks


def _segments(texts: DataFrame, blocks: int, most_segments: int) -> DataFrame:
    bits = min((blocks // 8).bit_length(), 16)
    short = texts.groupBy("block").applyInArrow(_fingerprints(bits), "bucket int, block int, short binary, n binary")
    answers = short.groupBy("bucket").applyInArrow(_judged(most_segments), "block int, bucket int, state binary")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_shared(bits), SEGMENTS)


def shared_segments(docs: DataFrame, work_dir: str | None = None, most_segments: int = MOST_SEGMENTS) -> DataFrame:
    """Segments of anchors that several documents hold; those of ``common`` anchors, with over ``most_segments``, are cut.

    Nothing is written to ``work_dir``.
    """
    return _segments(*text_blocks(docs), most_segments)


def without_repeats(docs: DataFrame, work_dir: str | None = None, most_segments: int = MOST_SEGMENTS) -> DataFrame:
    """What is left of each row of ``docs(doc_id, text)`` without passages of documents with a smaller doc_id.

    Passages are judged on the input. A null text is empty; texts below ``PASSAGE`` bytes stay whole; rows with equal
    doc_id never remove each other's text. Other columns are ignored. Nothing is written to ``work_dir``.
    """
    texts, blocks = text_blocks(docs)
    packed = _segments(texts, blocks, most_segments).mapInArrow(_packed(blocks // 2 + 1), "bucket int, rows binary")
    spans = packed.groupBy("bucket").applyInArrow(_spans, SPANS)
    return texts.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(_cut, RESULT)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document of ``documents`` repeats earlier documents, and a digest of the rest."""
    return without_repeats(read_documents(spark, tables_dir))
