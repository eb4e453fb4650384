"""Byte-level BPE encoding and decoding of whole corpora, one merge run per distinct word.

Texts fall into words, and words repeat. Each block of texts asks for its
distinct words; every distinct word of the corpus is encoded once, wherever it
was asked from; the ids come back to the blocks and are put together by the
words' positions. Decoding looks ids up in the table of token bytes, which is
as small as the vocabulary.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm import textbytes as tb
from reviewlens.llm.exchange import in_blocks, pack_numbers, texts_of, unpack_numbers

#: The split pattern of the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode white space, as the split pattern's \s reads it.
_SPACE = r"\t-\r \x85\xa0  -     　"
# Stretches that the split pattern never joins: a run of other characters with one space before it, or white space.
_WORD = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


_SPACES = re.findall(f"[{_SPACE}]", "".join(map(chr, range(0x3001))))


class Vocabulary:
    """Token bytes by rank, with the pattern that splits texts before merging."""

    def __init__(self, path: str, pattern: str = PATTERN) -> None:
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.pattern = pattern

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pattern": self.pattern}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("words", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def tokens(self) -> pa.Array:
        """Token bytes at the place of their rank."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array([tokens.get(rank) for rank in range(max(tokens, default=-1) + 1)], pa.large_binary())

    def texts_of(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each row of ids stands for: side by side, the bytes of all its tokens."""
        texts: list[bytes] = []
        for some in tb.slices(ids):
            found = self.tokens.take(pa.array(np.frombuffer(b"".join(some), "<u4")))
            edges = np.frombuffer(found.buffers()[1], np.int64)[np.cumsum([0, *(len(row) // 4 for row in some)])]
            letters = found.buffers()[2].to_pybytes()
            texts += [letters[a:b] for a, b in zip(edges, edges[1:])]
        return texts


def _units(text: str) -> list[str]:
    """The text cut before single spaces, or into words where white space is irregular."""
    if "\0" not in text:
        units = text.replace(" ", "\0 ").split("\0")
        if not units[0]:
            del units[0]
        if not any(c in text and (c + " " in text or " " + c in text) for c in _SPACES):
            return units
    return _WORD.findall(text)


def _compound(units: Iterable[str]) -> dict[str, list[str]]:
    """The words of those units that hold several, as around a line break; any other unit is a word."""
    return {u: words for u in units if len(words := _WORD.findall(u)) > 1}


def _dealt(units: Iterable[str], compound: dict[str, list[str]], parts: int) -> dict[int, list[str]]:
    """The units' distinct words by the part that is asked for them, in the order asked."""
    words = {u for u in units if u not in compound}.union(*compound.values())
    out: dict[int, list[str]] = {}
    for word in sorted(words):
        out.setdefault(xxhash.xxh3_64_intdigest(word) % parts, []).append(word)
    return out


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 8 << 20,
    decoded: bool = False,
) -> DataFrame:
    """Per document its token ids, as little-endian unsigned 32-bit integers in one binary column.

    The ids are those of encoding each text on its own without special tokens.
    With ``decoded`` a second column holds what the ids decode to, as
    :func:`decode` adds it, without another pass over the ids.

    Defined for odd rows: a null or empty text has no ids; rows with equal or
    null ids are encoded one by one; other columns are ignored.
    """
    rows, parts = in_blocks(docs, id_col, text_col, block_bytes)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def ask(block: pa.Table) -> pa.Table:
        units: set[str] = set()
        for text in texts_of(block):
            units.update(_units(text.decode()))
        asked = _dealt(units, _compound(units), parts)
        squeeze = zstandard.ZstdCompressor().compress
        return pa.table(
            {
                "part": pa.array(asked, pa.int32()),
                "block": pa.array([block["block"][0].as_py()] * len(asked), pa.int32()),
                "sizes": pa.array(
                    [pack_numbers(np.array([len(w) for w in words], np.uint64)) for words in asked.values()], pa.binary()
                ),
                "letters": pa.array([squeeze("".join(words).encode()) for words in asked.values()], pa.binary()),
            }
        )

    def answer(part: pa.Table) -> pa.Table:
        encoding, known, counts, ids = shared.value.encoding, {}, [], []
        expand = zstandard.ZstdDecompressor().decompress
        for sizes, letters in zip(part["sizes"].to_pylist(), part["letters"].to_pylist()):
            ends = np.cumsum(unpack_numbers(sizes), dtype=np.int64).tolist()
            words, found = expand(letters).decode(), []
            for at, end in zip([0, *ends], ends):
                word = words[at:end]
                if word not in known:
                    known[word] = tuple(encoding.encode_ordinary(word))
                found.append(known[word])
            counts.append(pack_numbers(np.array([len(x) for x in found], np.uint64)))
            ids.append(pack_numbers(np.array([i for x in found for i in x], np.uint64)))
        return pa.table(
            {
                "block": part["block"],
                "part": part["part"],
                "counts": pa.array(counts, pa.binary()),
                "ids": pa.array(ids, pa.binary()),
            }
        )

    kind = rows.schema["id"].dataType.simpleString()

    def assemble(block: pa.Table, answers: pa.Table) -> pa.Table:
        known: dict[str, str] = {}  # one string for each distinct unit, however often it occurs
        texts = [list(map(known.setdefault, units, units)) for units in (_units(t.decode()) for t in texts_of(block))]
        compound = _compound(known)
        asked = _dealt(known, compound, parts)
        ids: dict[str, bytes] = {}
        for part, counts, found in zip(*(answers[c].to_pylist() for c in ("part", "counts", "ids"))):
            flat = unpack_numbers(found).astype("<u4").tobytes()
            ends = (4 * np.cumsum(unpack_numbers(counts), dtype=np.int64)).tolist()
            ids.update(zip(asked[part], (flat[a:b] for a, b in zip([0, *ends], ends))))
        ids.update({u: b"".join(map(ids.__getitem__, words)) for u, words in compound.items()})
        found = [b"".join(map(ids.__getitem__, units)) for units in texts]
        columns = {id_col: block["id"], "ids": pa.array(found, pa.binary())}
        if decoded:
            columns["decoded"] = pa.array(shared.value.texts_of(found), pa.binary())
        return pa.table(columns)

    asked = rows.groupBy("block").applyInArrow(ask, "part int, block int, sizes binary, letters binary")
    answers = asked.groupBy("part").applyInArrow(answer, "block int, part int, counts binary, ids binary")
    return (
        rows.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(assemble, f"`{id_col}` {kind}, ids binary" + ", decoded binary" * decoded)
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``: the bytes that the token ids of each row stand for (null ids: no bytes)."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    at = encoded.columns.index(ids_col)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = shared.value.texts_of([ids or b"" for ids in batch.column(at).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(look_up, f"{fields}, decoded binary")
