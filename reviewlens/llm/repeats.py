"""Removing long passages that occur more than once anywhere in a corpus.

Every string of ``length`` bytes is judged, yet few are ever sent. A sparse
cover of the text, chosen by content, has a position in each such string, and
equal strings have it at the same place; so strings can only be equal where
the passages at their cover positions are. First these passages are named and
compared, a bucket of names at a time, together with the whole stretch of
strings that share a cover position. That settles unique text and the inside
of copies. Only where a stretch is repeated in part, at the edges of copies,
are its strings compared one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewlens.llm import textbytes as tb
from reviewlens.llm.exchange import in_blocks, pack_sorted, runs_by_part, texts_of, unpack_sorted
from reviewlens.llm.tables import saved

_STRETCH = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)

# What a bucket says of a stretch: unique; repeated as a whole; repeated as a
# whole and to be sent for others to compare with; to be compared string by string.
_UNIQUE, _REPEATED, _WITNESS, _PARTLY = range(4)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours."""
    size = len(values) - width + 1
    rows = -(-len(values) // width)
    table = np.full(rows * width, np.iinfo(values.dtype).max, values.dtype)
    table[: len(values)] = values
    table = table.reshape(rows, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:size], ahead[width - 1 : width - 1 + size])


@dataclass
class _Block:
    """A block's texts end to end, with the stretches of string starts that share a cover position."""

    buffer: np.ndarray
    begins: np.ndarray
    length: int
    first: np.ndarray
    last: np.ndarray
    name: np.ndarray
    whole: np.ndarray

    @classmethod
    def read(cls, texts: list[bytes], length: int) -> _Block:
        buffer = np.frombuffer(b"".join(texts), np.uint8)
        begins = np.cumsum([0, *map(len, texts)])
        # Strings do not run from one text into the next.
        closed = np.zeros(len(buffer) + 1, np.int32)
        np.add.at(closed, np.maximum(begins[:-1], begins[1:] - length + 1), 1)
        np.add.at(closed, begins[1:], -1)
        allowed = np.cumsum(closed[:-1]) == 0
        sample = length * 8 // 25
        parts = [[np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)] * 2]
        for at in range(0, len(buffer) - length + 1, _STRETCH):
            piece = buffer[at : at + _STRETCH + length - 1]
            count = len(piece) - length + 1
            sums = tb.running_sums(piece)
            place = np.arange(len(piece) - sample + 1)
            names = tb.stretch_hashes(sums, place, place + sample)
            least = _sliding_minimum((names & ~_PLACE) | place.astype(np.uint64), length - sample + 1)[:count]
            cover = (least & _PLACE).astype(np.int64)
            open_ = allowed[at : at + count]
            begin = open_.copy()
            begin[1:] &= ~open_[:-1] | (cover[1:] != cover[:-1])
            first = np.flatnonzero(begin)
            stops = np.append(np.flatnonzero(begin | ~open_), count)
            last = stops[np.searchsorted(stops, first, "right")] - 1
            whole = tb.stretch_hashes(sums, first, last + length)
            # A least hash is always small; mixed again, names fill the parts evenly.
            parts.append([first + at, last + at, tb.mix(names[cover[first]]), whole])
        return cls(buffer, begins, length, *(np.concatenate(x) for x in zip(*parts)))

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Order of the stretches by name and whole, where each distinct one begins in it, and each one's number."""
        order = np.lexsort((self.whole, self.name))
        name, whole = self.name[order], self.whole[order]
        new = np.ones(len(order), bool)
        new[1:] = (name[1:] != name[:-1]) | (whole[1:] != whole[:-1])
        number = np.empty(len(order), np.int64)
        number[order] = np.cumsum(new) - 1
        return order, np.flatnonzero(new), number

    def strings(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all strings in the chosen stretches."""
        sizes = self.last[chosen] - self.first[chosen] + 1
        ends = np.cumsum(sizes)
        starts = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[chosen] - ends + sizes, sizes)
        hashes = [np.zeros(0, np.uint64)]
        for at in range(0, len(self.buffer), _STRETCH):
            low, high = np.searchsorted(starts, (at, at + _STRETCH))
            if low < high:
                own = starts[low:high] - at
                sums = tb.running_sums(self.buffer[at : at + _STRETCH + self.length])
                hashes.append(tb.stretch_hashes(sums, own, own + self.length))
        return starts, np.concatenate(hashes)


def _steady(table: pa.Table) -> pa.Table:
    """A block's rows in an order that does not depend on how they arrived: answers refer to it."""
    packed = table["packed"].to_pylist()
    return table.take(pa.array(sorted(range(len(packed)), key=packed.__getitem__), pa.int64()))


def _messages(block: int, parts: int, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Ascending keys and their columns, cut into one row for each part of the key space that holds any."""
    asked, runs = runs_by_part(keys, parts)
    cut = lambda pack, x: pa.array([pack(x[a:b]) for a, b in runs], pa.binary())
    return pa.table(
        {"part": pa.array(asked), "block": pa.array([block] * len(asked), pa.int32())}
        | {"keys": cut(pack_sorted, keys)}
        | {name: cut(np.ndarray.tobytes, x) for name, x in columns.items()}
    )


def _gathered(part: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, kind) for x in part[column].to_pylist()])


def _replies(part: pa.Table, sizes: list[int], codes: np.ndarray, turn: int) -> pa.Table:
    ends = np.cumsum([0, *sizes])
    found = pa.array([codes[a:b].astype(np.uint8).tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
    return pa.table(
        {"block": part["block"], "part": part["part"], "turn": pa.array([turn] * len(found), pa.int32()), "found": found}
    )


def _judge_stretches(part: pa.Table) -> pa.Table:
    runs = [unpack_sorted(k) for k in part["keys"].to_pylist()]
    name, whole, count = np.concatenate(runs), _gathered(part, "whole", "<u8"), _gathered(part, "count", "u1")
    order = np.lexsort((whole, name))
    new_name = np.ones(len(order), bool)
    new_name[1:] = name[order][1:] != name[order][:-1]
    new_whole = new_name.copy()
    new_whole[1:] |= whole[order][1:] != whole[order][:-1]
    by_name, by_whole = np.cumsum(new_name) - 1, np.cumsum(new_whole) - 1
    seen = np.bincount(by_name, count[order])[by_name]
    alike = np.bincount(by_whole, count[order])[by_whole]
    kinds = np.bincount(by_name, new_whole)[by_name]
    codes = np.empty(len(order), np.uint8)
    codes[order] = np.select(
        [seen < 2, kinds == 1, (alike > 1) & new_whole, alike > 1], [_UNIQUE, _REPEATED, _WITNESS, _REPEATED], _PARTLY
    )
    return _replies(part, list(map(len, runs)), codes, 0)


def _judge_strings(part: pa.Table) -> pa.Table:
    runs = [unpack_sorted(k) for k in part["keys"].to_pylist()]
    _, place = np.unique(np.concatenate(runs), return_inverse=True)
    seen = np.bincount(place, _gathered(part, "count", "u1"))[place]
    return _replies(part, list(map(len, runs)), seen > 1, 1)


def _codes(answers: pa.Table, turn: int) -> np.ndarray:
    """A block's answers of one turn, in the order asked."""
    own = sorted((a["part"], a["found"]) for a in answers.to_pylist() if a["turn"] == turn)
    return np.frombuffer(b"".join(found for _, found in own), np.uint8)


def _asked_again(block: _Block, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches whose strings are sent: each distinct one once. Also the verdict on every stretch."""
    order, new, number = block.distinct()
    sent = order[new][np.isin(codes, (_WITNESS, _PARTLY))]
    return np.sort(sent), codes[number]


def remove_repeats(
    docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 8 << 20
) -> DataFrame:
    """Per document: its size in bytes, the removed spans, and the bytes that are kept.

    A byte is removed if a string of ``length`` bytes that covers it also
    starts anywhere else, in the same document or another. Strings are judged
    on the input, and never run across documents. ``removed`` lists maximal
    runs as (start, end).

    Strings are compared by 64-bit hash.

    Defined for odd rows: a null text is empty; documents shorter than
    ``length`` stay whole; rows with equal or null ids are separate
    documents; other columns are ignored.
    """
    rows, parts = in_blocks(docs, id_col, text_col, block_bytes)

    def ask_stretches(table: pa.Table) -> pa.Table:
        block = _Block.read(texts_of(_steady(table)), length)
        order, new, _ = block.distinct()
        count = np.minimum(np.diff(np.append(new, len(order))), 2).astype(np.uint8)
        return _messages(
            table["block"][0].as_py(), parts, block.name[order][new], whole=block.whole[order][new], count=count
        )

    def ask_strings(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block.read(texts_of(_steady(table)), length)
        sent, _ = _asked_again(block, _codes(answers, 0))
        keys, count = np.unique(block.strings(sent)[1], return_counts=True)
        return _messages(table["block"][0].as_py(), parts, keys, count=np.minimum(count, 2).astype(np.uint8))

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = _steady(table)
        block = _Block.read(texts_of(table), length)
        sent, verdict = _asked_again(block, _codes(answers, 0))
        keys = np.unique(block.strings(sent)[1])
        starts, hashes = block.strings(np.flatnonzero(verdict == _PARTLY))
        partly = starts[_codes(answers, 1)[np.searchsorted(keys, hashes)] > 0]
        cover = np.zeros(len(block.buffer) + 1, np.int32)
        whole = np.isin(verdict, (_REPEATED, _WITNESS))
        np.add.at(cover, block.first[whole], 1)
        np.add.at(cover, block.last[whole] + length, -1)
        np.add.at(cover, partly, 1)
        np.add.at(cover, partly + length, -1)
        gone = np.cumsum(cover[:-1]) > 0
        spans, kept = [], []
        for a, b in zip(block.begins, block.begins[1:]):
            own = np.zeros(b - a + 2, np.int8)
            own[1:-1] = gone[a:b]
            edge = np.flatnonzero(np.diff(own)).tolist()
            spans.append([{"start": x, "end": y} for x, y in zip(edge[::2], edge[1::2])])
            kept.append(block.buffer[a:b][~gone[a:b]].tobytes())
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table(
            {
                id_col: table["id"],
                "n_bytes": pa.array(np.diff(block.begins)),
                "removed": pa.array(spans, span),
                "kept": pa.array(kept, pa.binary()),
            }
        )

    reply = "block int, part int, turn int, found binary"
    asked = rows.groupBy("block").applyInArrow(
        ask_stretches, "part int, block int, keys binary, whole binary, count binary"
    )
    stretches = saved(asked.groupBy("part").applyInArrow(_judge_stretches, reply), "repeated-stretches")
    asked = (
        rows.groupBy("block")
        .cogroup(stretches.groupBy("block"))
        .applyInArrow(ask_strings, "part int, block int, keys binary, count binary")
    )
    strings = asked.groupBy("part").applyInArrow(_judge_strings, reply)
    kind = rows.schema["id"].dataType.simpleString()
    return (
        rows.groupBy("block")
        .cogroup(stretches.union(strings).groupBy("block"))
        .applyInArrow(
            cut, f"`{id_col}` {kind}, n_bytes long, removed array<struct<start:bigint,end:bigint>>, kept binary"
        )
    )
