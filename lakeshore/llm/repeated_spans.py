"""Removal of byte strings that occur more than once in a corpus.

A text loses every byte covered by a ``length``-byte string (a window) that
also starts anywhere else, in another text or at another place of the same
one. Equal windows are found exactly, without sorting the whole corpus at once:

1. Every window has an anchor: the smallest hash among its ``ANCHOR_BYTES``-byte
   strings. Equal windows have equal anchors. A run of neighbouring windows with
   one anchor makes a piece of text.
   Pieces that follow themselves, as in a row of equal characters, are kept as one
   piece with its number of times.
2. Anchors that stand in one place only are dropped; so most text goes no further.
3. The remaining pieces, equal ones counted once with their number, are dealt to
   tasks by anchor. Each task searches batches of about a megabyte with a
   Burrows-Wheeler transform (see ``bwt``) for windows that occur twice.
4. What was found is laid back onto the texts.

Equal texts are treated once. NULL counts as an empty text; texts shorter than
``length`` bytes keep everything.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.bwt import repeated_starts
from lakeshore.llm.columns import text_key
from lakeshore.llm.staging import staged

ANCHOR_BYTES = 32
BLOCK_BYTES = 1 << 17  # windows hashed at a time, so that the arrays stay in the processor's cache
SEARCH_BYTES = 1 << 20  # text searched at a time


def window_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each ``length``-byte window of ``data`` (uint8), and whether a run begins there.

    A run ends where the anchor changes, and where the same anchor comes in
    again: so no two windows of one run are equal.
    """
    size, factor = 1, np.uint64(0x9E3779B97F4A7C15)
    hashed = data.astype(np.uint64)
    with np.errstate(over="ignore"):
        while size < ANCHOR_BYTES:
            hashed = hashed[:-size] * factor + hashed[size:]
            factor, size = factor * factor, 2 * size
        hashed ^= hashed >> np.uint64(29)
        hashed *= np.uint64(0xBF58476D1CE4E5B9)
    hashed ^= hashed >> np.uint64(32)
    wanted, size, least = length - ANCHOR_BYTES + 1, 1, hashed
    while 2 * size <= wanted:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = wanted - size
    least = np.minimum(least[: len(least) - rest], least[rest:])
    begins = np.append(True, (least[1:] != least[:-1]) | (hashed[wanted:] == least[:-1]))
    return least.view(np.int64), begins


def repeats_previous(data: np.ndarray, anchors: np.ndarray, owner: np.ndarray, start: np.ndarray,
                     end: np.ndarray, length: int) -> np.ndarray:
    """Whether each run of windows ``[start, end)`` follows a run of the same text with the same bytes."""
    windows = end - start
    same = np.append(False, (anchors[1:] == anchors[:-1]) & (owner[1:] == owner[:-1])
                     & (windows[1:] == windows[:-1]) & (start[1:] == end[:-1]))
    maybe = np.flatnonzero(same)
    for step in np.unique(windows[maybe]):
        runs = maybe[windows[maybe] == step]
        low, high = start[runs[0]], end[runs[-1]] + length - 1
        differ = np.append(0, np.cumsum(data[low:high] != data[low - step : high - step]))
        same[runs] = differ[end[runs] + length - 1 - low] == differ[start[runs] - low]
    return same


def _without_third_copies(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Two copies of a text tell that all of it is repeated; a batch with more sends no more."""
    seen, kept = Counter(), []
    for row, key in enumerate(batch.column(0).to_pylist()):
        seen[key] += 1
        if seen[key] <= 2:
            kept.append(row)
    return batch if len(kept) == len(batch) else batch.take(pa.array(kept))


def _anchor_runs(length: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_without_third_copies, batches):
            keys, texts = batch.column(0), batch.column(1).cast(pa.large_binary())
            _, bounds, data = texts.buffers()
            bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(data or b"", np.uint8)
            for at in range(bounds[0], bounds[-1] - length + 1, BLOCK_BYTES):
                anchors, cut = window_anchors(data[at : min(at + BLOCK_BYTES + length - 1, bounds[-1])], length)
                inside = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, at + len(anchors))]
                cut[inside - at] = True
                start = np.flatnonzero(cut)
                end = np.append(start[1:], len(anchors)) + at
                anchors, start = anchors[start], start + at
                owner = np.searchsorted(bounds, start, "right") - 1
                end = np.minimum(end, bounds[owner + 1] - length + 1)
                whole = end > start
                anchors, owner, start, end = anchors[whole], owner[whole], start[whole], end[whole]
                first = np.flatnonzero(~repeats_previous(data, anchors, owner, start, end, length))
                times = np.diff(np.append(first, len(start)))
                anchors, owner, start, end = anchors[first], owner[first], start[first], end[first]
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchors), keys.take(pa.array(owner)),
                    pa.array((start - bounds[owner]).astype(np.int32)),
                    pa.array((end - start).astype(np.int32)), pa.array(times.astype(np.int32)),
                ], ["anchor", "text_key", "start", "windows", "times"])

    return runs


def _repeats_in_pieces(length: int):
    """For rows sorted by anchor: each piece's key and the ranges of its bytes that are repeated."""
    def search(pieces: list[bytes], copies: list[int]) -> pa.RecordBatch:
        keys, starts, ends = [], [], []
        for piece, at in zip(pieces, repeated_starts(pieces, np.array(copies), length), strict=True):
            if len(at):
                keys.append(hashlib.md5(piece).digest())
                gap = np.flatnonzero(np.diff(at) > 1)
                starts.append(at[np.append(0, gap + 1)].astype(np.int32))
                ends.append((at[np.append(gap, len(at) - 1)] + length).astype(np.int32))
        return pa.RecordBatch.from_arrays([
            pa.array(keys, pa.binary()), pa.array(starts, pa.list_(pa.int32())), pa.array(ends, pa.list_(pa.int32())),
        ], ["piece_key", "starts", "ends"])

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, copies, size, last = [], [], 0, None
        for batch in batches:
            for anchor, piece, n in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if size >= SEARCH_BYTES and anchor != last:
                    yield search(pieces, copies)
                    pieces, copies, size = [], [], 0
                pieces.append(piece)
                copies.append(n)
                size, last = size + len(piece), anchor
        if pieces:
            yield search(pieces, copies)

    return repeats


def _joined_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping and touching ranges of each text made one."""
    for batch in batches:
        spans = []
        for ranges in batch.column(1).to_pylist():
            starts = np.sort([s for r in ranges for s in r["starts"]])
            ends = np.sort([e for r in ranges for e in r["ends"]])
            new = np.append(True, starts[1:] > ends[:-1])
            spans.append([{"start": s, "end": e} for s, e in zip(
                starts[new].tolist(), ends[np.append(new[1:], True)].tolist(), strict=True)])
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))),
        ], ["text_key", "spans"])


def without_repeated_spans(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """One row per different text: ``text_key``, ``text``, ``spans`` and ``kept``.

    ``spans`` are the removed byte ranges ``[start, end)`` in order, none of
    them touching another; ``kept`` holds the remaining bytes. A removed range
    may cut a character, so ``kept`` is binary.
    """
    if length < 2 * ANCHOR_BYTES:
        raise ValueError(f"length must be at least {2 * ANCHOR_BYTES} bytes")
    whole = F.coalesce(F.col(text), F.lit("")).alias("text")
    keyed = docs.select(text_key(F.col(text)).alias("text_key"), whole)
    runs = keyed.mapInArrow(
        _anchor_runs(length), "anchor long, text_key binary, start int, windows int, times int")
    # One shuffle finds the anchors with several places and keeps those places.
    places = F.sum("times").over(Window.partitionBy("anchor"))
    by_text = (
        staged(runs, "anchor-runs", batch_rows=500).withColumn("places", places).where("places > 1")
        .groupBy("anchor", "text_key", "start", "windows", "times").agg(F.count("*").alias("copies"))
        .groupBy("text_key").agg(F.collect_list(F.struct("anchor", "start", "windows", "times", "copies")).alias("runs"))
    )
    texts = keyed.groupBy("text_key").agg(F.first("text").alias("text"))
    pieces = texts.join(by_text, "text_key").select(
        "text_key",
        F.explode(F.transform("runs", lambda run: F.struct(
            run["anchor"].alias("anchor"), run["start"].alias("start"),
            ((run["times"] - 1) * run["windows"]).alias("further"), (run["copies"] * run["times"]).alias("copies"),
            F.substring(F.col("text").cast("binary"), run["start"] + 1, run["windows"] + length - 1).alias("piece"),
        ))).alias("run"),
    ).select("text_key", "run.*")
    found = (
        pieces.groupBy("anchor", "piece").agg(F.sum("copies").alias("copies"))
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_repeats_in_pieces(length), "piece_key binary, starts array<int>, ends array<int>")
    )
    # A piece that follows itself is repeated as a whole: one range, up to the end of its last time.
    starts = F.transform("starts", lambda x: x + F.col("start"))
    ends = F.transform("ends", lambda x: x + F.col("start") + F.col("further"))
    spans = (
        pieces.select("text_key", "start", "further", F.unhex(F.md5("piece")).alias("piece_key")).join(found, "piece_key")
        .groupBy("text_key")
        .agg(F.collect_list(F.struct(starts.alias("starts"), ends.alias("ends"))).alias("ranges"))
        .mapInArrow(_joined_spans, "text_key binary, spans array<struct<start:int,end:int>>")
    )
    data = F.col("text").cast("binary")
    between = F.transform("spans", lambda span, i: F.struct(
        F.when(i == 0, 0).otherwise(F.get("spans", i - 1)["end"]).alias("start"), span["start"].alias("end")))
    before = F.aggregate(between, F.lit(b""), lambda kept, gap: F.concat(
        kept, F.substring(data, gap["start"] + 1, gap["end"] - gap["start"])))
    after = F.substring(data, F.element_at("spans", -1)["end"] + 1, F.octet_length("text"))
    return texts.join(spans, "text_key", "left").select(
        "text_key", "text",
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.when(F.col("spans").isNull(), data).otherwise(F.concat(before, after)).alias("kept"),
    )
