"""Removal of passages that an earlier document already has, by sorting suffixes.

A byte goes if it lies in a string of ``LEAST`` bytes that also starts somewhere in a document
with a smaller id. Sorting all suffixes of a corpus would show every such string, but most
suffixes have no partner. So the work is done in four steps, each dealt over the cluster:

1. Every string of ``LEAST`` bytes has an anchor, the 16 bytes in it with the smallest hash.
   Equal strings have equal anchors, and neighbouring strings mostly share theirs. Batches of
   documents send the hashes of their anchors (four bytes for about 19 bytes of text).
2. Anchors that two documents have are reported back, and the text around them is sent on,
   identical stretches of a batch once.
3. Stretches with the same anchor meet. Their suffixes are mergesorted; two suffixes are
   compared by binary search for their common extension on prefix polynomial hashes.
   Neighbours that agree in ``LEAST`` bytes are compared byte by byte, so a collision of
   hashes can't remove text.
4. Each document gets its spans and is cut.

Batches and buckets have a fixed size, so their number grows with the corpus. A passage that
very many documents share is sent by each batch for its first document only; the others of the
batch lose it in any case.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm.runtime import documents, prepare
from feedforge.llm.textbytes import byte_codes, inverse_base, mix, powers, prefix_sums, slices

LEAST = 50
ANCHOR = 16
BATCH_BYTES = 4_000_000
_LOW = np.uint64(0xFFFFFFFF)


def _window_hashes(total: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all strings of ``size`` bytes, from the prefix hashes of a text."""
    n = max(0, len(total) - size)
    return (total[size:] - total[:n]) * powers(n, inverse_base())


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: first start, number of starts, row, anchor."""
    none = np.zeros(0, np.int64)
    if len(data) < LEAST:
        return none, none, none, none.astype(np.uint64)
    least = mix(_window_hashes(prefix_sums(data, byte_codes()), ANCHOR))
    reach, span = 1, LEAST - ANCHOR + 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if span > reach:
        least = np.minimum(least[: reach - span], least[span - reach :])
    size = np.diff(offsets)
    starts = np.maximum(size - LEAST + 1, 0)  # of strings that lie in the row
    row = np.repeat(np.arange(len(size)), starts)
    at = np.arange(len(row)) - np.repeat(np.cumsum(starts) - starts, starts) + offsets[row]
    anchor = least[at]
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))) if len(row) else none
    return at[first], np.diff(np.append(first, len(row))), row[first], mix(anchor[first])


def gather(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The stretches ``data[start : start + length]``, one after the other."""
    ends = np.cumsum(length)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)]


def common_extension(total: np.ndarray, inverse: np.ndarray, one: np.ndarray, other: np.ndarray, most: int = LEAST) -> np.ndarray:
    """How many bytes two suffixes have in common, up to ``most``, by binary search on hashes."""
    found = np.zeros(len(one), np.int64)
    step = 1 << (most.bit_length() - 1)
    while step:
        a, b, fits = one + found, other + found, found + step <= most
        a, b = np.where(fits, a, 0), np.where(fits, b, 0)
        equal = (total[a + step] - total[a]) * inverse[a] == (total[b + step] - total[b]) * inverse[b]
        found += step * (fits & equal)
        step >>= 1
    return found


def sort_suffixes(data: np.ndarray, total: np.ndarray, start: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Order of the suffixes at ``start`` by their first ``LEAST`` bytes within each group.

    ``group`` is sorted. A mergesort from the bottom up; all merges of a level run together:
    each suffix finds its rank in the sibling run by binary search.
    """
    inverse = powers(len(total), inverse_base())
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, np.int64)
    size = np.diff(np.append(first, len(group)))
    begin, end = np.repeat(first, size), np.repeat(first + size, size)
    local = np.arange(len(group)) - begin
    order = np.arange(len(group))
    width = 1
    while width < size.max(initial=0):
        run = local // width
        low = np.minimum(begin + (run ^ 1) * width, end)
        high = np.minimum(low + width, end)
        sibling, is_right = low.copy(), (run & 1).astype(bool)
        for _ in range(width.bit_length()):
            live = np.flatnonzero(low < high)
            if not len(live):
                break
            middle = (low[live] + high[live]) // 2
            mine, theirs = start[order[live]], start[order[middle]]
            common = common_extension(total, inverse, mine, theirs)
            same = common >= LEAST
            step = np.where(same, 0, common)
            before = np.where(same, is_right[live], data[theirs + step] < data[mine + step])
            low[live] = np.where(before, middle + 1, low[live])
            high[live] = np.where(before, high[live], middle)
        place = begin + (run & ~1) * width + local % width + (low - sibling)
        order[place] = order.copy()
        width *= 2
    return order


def equal_strings(data: np.ndarray, one: np.ndarray, other: np.ndarray) -> bool:
    """Whether the strings of ``LEAST`` bytes at ``one`` are those at ``other``, byte by byte."""
    span = np.arange(LEAST)
    parts = np.array_split(np.arange(len(one)), len(one) // 100_000 + 1)
    return all((data[one[p, None] + span] == data[other[p, None] + span]).all() for p in parts)


def smallest_owner(data: np.ndarray, length: np.ndarray, anchor: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For every string start of distinct stretches, the smallest owner of an equal string.

    ``length`` is that of each stretch; each has ``length - LEAST + 1`` starts, which follow
    each other in the result.
    """
    begin = np.cumsum(length) - length
    starts = length - LEAST + 1
    stretch = np.repeat(np.arange(len(length)), starts)
    at = np.arange(len(stretch)) - np.repeat(np.cumsum(starts) - starts, starts) + begin[stretch]
    result = owner[stretch]
    seed = 0
    while True:
        total = prefix_sums(data, byte_codes(seed))
        value = mix(_window_hashes(total, LEAST)[at])
        # A string whose hash no other has needs no place in the order.
        slot = (value & np.uint64((1 << 22) - 1)).astype(np.int64)
        partnered = np.flatnonzero(np.bincount(slot, minlength=1 << 22)[slot] > 1)
        # Text like "ha ha ha" makes long stretches of few different strings; each is sorted once.
        within = partnered[starts[stretch[partnered]] > LEAST - ANCHOR + 1]
        within = within[np.lexsort((value[within], stretch[within]))]
        again = np.append(False, (value[within[1:]] == value[within[:-1]]) & (stretch[within[1:]] == stretch[within[:-1]]))[: len(within)]
        first_of = within[np.maximum.accumulate(np.where(again, 0, np.arange(len(within))))]
        repeats, originals = within[again], first_of[again]
        if not equal_strings(data, at[repeats], at[originals]):
            seed += 1
            continue
        alone = np.ones(len(at), bool)
        alone[repeats] = False
        partnered = partnered[alone[partnered]]
        key = anchor[stretch[partnered]] ^ (value[partnered] >> np.uint64(48))
        partnered = partnered[np.argsort(key, kind="stable")]
        key = np.sort(key)
        new = np.append(True, key[1:] != key[:-1]) if len(key) else np.zeros(0, bool)
        number = np.cumsum(new) - 1
        several = np.bincount(number, minlength=1)[number] > 1 if len(key) else new
        partnered, number = partnered[several], number[several]
        order = partnered[sort_suffixes(data, total, at[partnered], number)]
        if len(order) < 2:
            return result
        one, other = at[order[:-1]], at[order[1:]]
        same = common_extension(total, powers(len(total), inverse_base()), one, other) >= LEAST
        pairs = np.flatnonzero(same)
        if equal_strings(data, one[pairs], other[pairs]):
            first = np.flatnonzero(np.append(True, ~same))
            least = np.minimum.reduceat(owner[stretch[order]], first)
            result[order] = np.repeat(least, np.diff(np.append(first, len(order))))
            result[repeats] = result[originals]
            return result
        seed += 1  # unequal bytes with equal hashes: sort by other hashes


def _numbers(column: pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in all values of a binary column, and how many each value has."""
    parts = [np.frombuffer(x.as_buffer(), kind) for x in column]
    return np.concatenate(parts) if parts else np.zeros(0, kind), np.array([len(p) for p in parts], np.int64)


def _by_bucket(bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by bucket, the buckets there are, and the bounds of each in that order."""
    order = np.argsort(bucket, kind="stable")
    there, first = np.unique(bucket[order], return_index=True)
    return order, there, np.append(first, len(bucket))


def _send_anchors(buckets: int):
    def run(key: tuple, texts: pa.Table) -> pa.Table:
        anchors, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, _, data, offsets in slices(texts["text"]):
            _, _, row, anchor = anchored_runs(data, offsets)
            anchors.append(anchor)
            rows.append(row + first)
        anchor, row = np.concatenate(anchors), np.concatenate(rows)
        order = np.argsort(anchor, kind="stable")
        anchor, row = anchor[order], row[order]
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(anchor) else np.zeros(0, np.int64)
        several = np.maximum.reduceat(row, first) > row[first] if len(first) else np.zeros(0, bool)
        anchor = anchor[first]
        order, there, bounds = _by_bucket((anchor >> np.uint64(32)) % np.uint64(buckets))
        rows = [(anchor[order[a:b]], several[order[a:b]]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        low = lambda x: (x & _LOW).astype(np.uint32).tobytes()
        return pa.table(
            [
                pa.array(there.astype(np.int64)),
                pa.array(np.full(len(there), key[0].as_py()), pa.int64()),
                pa.array([low(x[~s]) for x, s in rows], pa.binary()),
                pa.array([low(x[s]) for x, s in rows], pa.binary()),
            ],
            ["bucket", "batch", "single", "several"],
        )

    return run


def _report_shared(key: tuple, sent: pa.Table) -> pa.Table:
    """Per batch, those of its anchors that two documents have, in one batch or in two."""
    single, counts = _numbers(sent["single"], "<u4")
    several, more = _numbers(sent["several"], "<u4")
    value, times = np.unique(np.concatenate([single, np.repeat(several, 2)]), return_counts=True)
    shared = times[np.searchsorted(value, single)] > 1
    back = [
        np.concatenate([a[s], b]).tobytes()
        for a, s, b in zip(*(np.split(x, np.cumsum(n)[:-1]) for x, n in ((single, counts), (shared, counts), (several, more))), strict=True)
    ]
    return pa.table([sent["batch"], sent["bucket"], pa.array(back, pa.binary())], ["batch", "bucket", "shared"])


def _send_stretches(buckets: int):
    names = ["bucket", "batch", "text", "lengths", "anchors", "stretch", "doc", "start"]

    def run(key: tuple, texts: pa.Table, reported: pa.Table) -> pa.Table:
        low, counts = _numbers(reported["shared"], "<u4")
        bucket = np.repeat(reported["bucket"].to_numpy(), counts).astype(np.uint64)
        shared = np.unique((bucket << np.uint64(32)) | low)
        columns = [[] for _ in names]
        ids = texts["doc_id"].to_numpy()

        def add(bucket: int, *values: bytes) -> None:
            for column, value in zip(columns, (bucket, key[0].as_py(), *values), strict=True):
                column.append(value)

        for first_row, _, data, offsets in slices(texts["text"]) if len(shared) else ():
            start, starts, row, anchor = anchored_runs(data, offsets)
            bucket = (anchor >> np.uint64(32)) % np.uint64(buckets)
            full = (bucket << np.uint64(32)) | (anchor & _LOW)
            mine = shared[np.minimum(np.searchsorted(shared, full), len(shared) - 1)] == full
            start, length, row, anchor, bucket = start[mine], starts[mine] + LEAST - 1, row[mine], anchor[mine], bucket[mine]
            position, doc = start - offsets[row], ids[first_row + row]
            order, there, bounds = _by_bucket(bucket)
            # A document loses a stretch that an earlier one of its batch has, whatever others have.
            known_repeats = [np.zeros(0, np.int64)]
            for number, a, b in zip(there.tolist(), bounds[:-1], bounds[1:], strict=True):
                own = order[a:b]
                text, ends = gather(data, start[own], length[own]).tobytes(), np.cumsum(length[own]).tolist()
                known: dict[bytes, int] = {}  # equal stretches are sent once
                stretch = [known.setdefault(text[x:y], len(known)) for x, y in zip([0, *ends], ends)]
                stretch = np.array(stretch)
                once = own[np.unique(stretch, return_index=True)[1]]
                smallest = np.full(len(once), np.iinfo(np.int64).max)
                np.minimum.at(smallest, stretch, doc[own])
                sent = doc[own] == smallest[stretch]
                known_repeats.append(own[~sent])
                own = own[sent]
                numbers = ((length[once], "<i4"), (anchor[once] & _LOW, "<u4"), (stretch[sent], "<i4"), (doc[own], "<i8"), (position[own], "<i8"))
                add(number, b"".join(known), *(np.asarray(x).astype(kind).tobytes() for x, kind in numbers))
            own = np.concatenate(known_repeats)
            if len(own):
                add(-1 - key[0].as_py(), b"", length[own].astype("<i4").tobytes(), b"", b"", doc[own].astype("<i8").tobytes(), position[own].astype("<i8").tobytes())
        kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 6]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return run


def _spans_per_batch(batch: np.ndarray, doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Table:
    order, there, bounds = _by_bucket(batch)
    pack = lambda x: pa.array([x[order[a:b]].astype("<i8").tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
    return pa.table([pa.array(there, pa.int64()), pack(doc), pack(start), pack(end)], ["batch", "doc", "start", "end"])


def _find_repeats(key: tuple, sent: pa.Table) -> pa.Table:
    """Spans ``doc, start, end`` that an earlier document has, per batch.

    A bucket below 0 holds the spans that a batch already knows.
    """
    length, counts = _numbers(sent["lengths"], "<i4")
    anchor, _ = _numbers(sent["anchors"], "<u4")
    stretch, uses = _numbers(sent["stretch"], "<i4")
    doc, _ = _numbers(sent["doc"], "<i8")
    position, _ = _numbers(sent["start"], "<i8")
    length = length.astype(np.int64)
    if key[0].as_py() < 0:
        return _spans_per_batch(np.repeat(sent["batch"].to_numpy(), counts), doc, position, position + length)
    stretch = stretch + np.repeat(np.cumsum(counts) - counts, uses)
    batch = np.repeat(sent["batch"].to_numpy(), uses)

    # Stretches that several batches sent are one.
    text, known, same_as = b"".join(x.as_py() for x in sent["text"]), {}, []
    end = 0
    for n in length.tolist():
        same_as.append(known.setdefault(text[end : end + n], len(known)))
        end += n
    same_as = np.array(same_as, np.int64)
    once = np.unique(same_as, return_index=True)[1]
    stretch, length, anchor = same_as[stretch], length[once], anchor[once].astype(np.uint64)
    owner = np.full(len(once), np.iinfo(np.int64).max)
    np.minimum.at(owner, stretch, doc)

    least = smallest_owner(np.frombuffer(b"".join(known), np.uint8), length, anchor, owner)
    starts = length - LEAST + 1
    begin = np.cumsum(starts) - starts
    # Later owners of a stretch lose all of it; the first one loses what others had before it.
    later = doc > owner[stretch]
    spans = [(batch[later], doc[later], position[later], position[later] + length[stretch[later]])]
    touched = np.add.reduceat(least < np.repeat(owner, starts), begin) > 0
    first = np.flatnonzero(~later & touched[stretch])
    at = gather(np.arange(len(least)), begin[stretch[first]], starts[stretch[first]])
    use = np.repeat(first, starts[stretch[first]])
    gone = least[at] < doc[use]
    at, use = at[gone], use[gone]
    where = position[use] + at - begin[stretch[use]]
    new = np.append(True, (use[1:] != use[:-1]) | (where[1:] != where[:-1] + 1)) if len(use) else np.zeros(0, bool)
    last = np.append(new[1:], True) if len(use) else new
    spans.append((batch[use[new]], doc[use[new]], where[new], where[last] + LEAST))
    return _spans_per_batch(*(np.concatenate(x) for x in zip(*spans, strict=True)))


def merged_spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans, as spans that neither overlap nor touch."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.append(True, start[1:] > reach[:-1])
    return start[new], reach[np.append(new[1:], True)]


def whole_characters(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans without characters that they hold only in part."""
    inside = lambda at: (at < len(data)) & ((data[np.minimum(at, len(data) - 1)] & 0xC0) == 0x80)
    for _ in range(3):
        start = start + inside(start)
        end = end - inside(end)
    return start, end


def _cut(key: tuple, texts: pa.Table, spans: pa.Table) -> pa.Table:
    doc, start, end = (_numbers(spans[n], "<i8")[0] for n in ("doc", "start", "end"))
    order = np.argsort(doc, kind="stable")
    doc, start, end = doc[order], start[order], end[order]
    columns = [[] for _ in range(5)]
    for doc_id, text in zip(texts["doc_id"].to_pylist(), texts["text"], strict=True):
        whole = (text.as_py() or "").encode()
        low, high = np.searchsorted(doc, [doc_id, doc_id + 1])
        removed, n_spans, kept, left = 0, 0, whole, whole
        if high > low:
            data = np.frombuffer(whole, np.uint8)
            a, b = merged_spans(start[low:high], end[low:high])
            removed, n_spans = int((b - a).sum()), len(a)
            without = lambda a, b: b"".join(whole[x:y] for x, y in zip([0, *b], [*a, len(whole)], strict=True))
            kept, left = without(a, b), without(*whole_characters(data, a, b))
        for column, value in zip(columns, (len(whole), removed, n_spans, hashlib.sha256(kept).hexdigest(), left.decode()), strict=True):
            column.append(value)
    kinds = [pa.int64()] * 3 + [pa.string()] * 2
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
    return pa.table([texts["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_text`` of every document.

    Bytes covered by a 50-byte string that also starts in a document with a smaller id are
    removed; matches are judged on the texts as given. ``n_spans`` counts maximal removed
    runs and ``kept_sha256`` is of the remaining bytes. ``kept_text`` is what remains as
    text: a character of which only a part repeats stays whole.

    A null text is empty. Rows without an id are left out. Rows that share an id don't
    affect each other, and each loses what any of them loses at its place.
    """
    prepare(spark)
    docs = documents(docs.where(F.col(id_col).isNotNull()), id_col, text_col)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = max(1, -(-size // BATCH_BYTES))

    def texts():
        batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")
        return docs.select(F.col("doc_id").alias("doc_id"), F.col("text").alias("text"), batch).groupBy("batch")

    anchors = texts().applyInArrow(_send_anchors(batches), "bucket long, batch long, single binary, several binary")
    shared = anchors.groupBy("bucket").applyInArrow(_report_shared, "batch long, bucket long, shared binary")
    stretches = texts().cogroup(shared.groupBy("batch")).applyInArrow(
        _send_stretches(batches),
        "bucket long, batch long, text binary, lengths binary, anchors binary, stretch binary, doc binary, start binary",
    )
    spans = stretches.groupBy("bucket").applyInArrow(_find_repeats, "batch long, doc binary, start binary, end binary")
    return texts().cogroup(spans.groupBy("batch")).applyInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages take from the ``documents`` table, with digests of the rest."""
    return remove_repeated_passages(spark, spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept_text")
