"""Packing tokenized documents into training sequences of a fixed length.

Documents become token ids followed by id 0; only those longer than a
sequence are cut, the first piece taking what is left over.  Best fit places
the pieces, then a local search swaps and moves them between underfull
sequences, always raising the sum of squared fills, until sequences empty.

A null text counts as empty and still takes one place, for its closing id 0.
Repeated rows are packed as often as they come.
"""

from __future__ import annotations

import heapq
import itertools
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from playledger.llm.tables import keep, read_table
from playledger.llm.words import slices

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 50_000
KNOWN_WORDS = 100_000
END = np.uint32(0).tobytes()

PIECES = "doc_id long, piece int, start long, length long, ids binary"
_PIECE_SCHEMA = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

# The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordTokenizer:
    """Token ids of whole texts, looked up word by word.

    The byte-level pattern never joins a word to the white space after it, so a
    text may be cut before each lone space or line end without changing its ids.
    Words met before come from a dictionary; new ones are encoded together.
    Texts with longer runs of white space or special tokens are encoded whole.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            written = json.load(file)
        self.special = [x["content"] for x in written.get("added_tokens", [])]
        self.unsafe = [*self.special, "  ", " \n", "\n ", "\n\n"]
        shown = _byte_alphabet()
        # Ids of this vocabulary follow the order of merges, so they serve as ranks.
        ranks = {bytes(shown[c] for c in token): i for token, i in written["model"]["vocab"].items() if token not in self.special}
        self.words = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.opens = np.zeros(max(ranks.values()) + 1, bool)
        self.opens[[i for token, i in ranks.items() if token[:1] in (b" ", b"\n")]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        split = [None if any(x in t for x in self.unsafe) else t.replace("\n", " \n").split(" ") for t in texts]
        self._learn(set().union(*(words[1:] for words in split if words)))
        known = self.known
        return [
            self._encode_whole(text) if words is None
            else np.array(self.words.encode_ordinary(words[0]), "<u4").tobytes() + b"".join([known[w] for w in words[1:]])
            for text, words in zip(texts, split)
        ]

    def _encode_whole(self, text: str) -> bytes:
        special = any(x in text for x in self.special)
        ids = self.whole.encode(text, add_special_tokens=False).ids if special else self.words.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = list(words - self.known.keys())
        if not new:
            return
        spaced = [w if w[:1] == "\n" else " " + w for w in new]
        ids = np.array(self.words.encode_ordinary("".join(spaced)), "<u4")
        cuts = (np.flatnonzero(self.opens[ids]) * 4).tolist()
        if len(cuts) == len(new):
            packed = ids.tobytes()
            self.known.update(zip(new, [packed[a:b] for a, b in zip(cuts, [*cuts[1:], len(packed)])]))
        else:  # a word ends or begins with other white space
            self.known.update((w, np.array(self.words.encode_ordinary(text), "<u4").tobytes()) for w, text in zip(new, spaced))


def _byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable
    ones stand for themselves, the rest are numbered from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


_tokenizers: dict[str, WordTokenizer] = {}  # one for each Python worker


def _pieces(batches: Iterator[pa.RecordBatch], path: str, most: int) -> Iterator[pa.RecordBatch]:
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    tokenizer = _tokenizers[path]
    for batch in slices(batches):
        doc, piece, start, length, packed = [], [], [], [], []
        texts = [text or "" for text in batch.column("text").to_pylist()]
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(texts)):
            ids += END
            n = len(ids) // 4
            edges = [0, *range((n - 1) % most + 1, n + 1, most)]
            for k, (a, b) in enumerate(zip(edges, edges[1:])):
                doc.append(doc_id), piece.append(k), start.append(a), length.append(b - a), packed.append(ids[4 * a : 4 * b])
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip((doc, piece, start, length, packed), _PIECE_SCHEMA.types)], schema=_PIECE_SCHEMA)


def token_pieces(docs: DataFrame, tokenizer: str | None = None, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents as pieces of at most ``most`` token ids (``ids``: little-endian unsigned 32-bit)."""
    path = tokenizer or default_tokenizer()
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _pieces(batches, path, most), PIECES)


def best_fit(sizes: np.ndarray, most: int) -> np.ndarray:
    """Bin of each size, largest first into the fullest bin with room."""
    bins, rooms, open_rooms, made = np.empty(len(sizes), np.int64), [[] for _ in range(most + 1)], 0, 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            room, b, made = most, made, made + 1
        left = room - size
        if left:
            if not rooms[left]:
                open_rooms |= 1 << left
            rooms[left].append(b)
        bins[i] = b
    return bins


class Bins:
    """Bins with their items, and what could make way in those with room.

    ``places[n]`` is a heap of places that take a group of size ``n`` in: the size of
    the item that must leave, the item, and its bin; free room is an item -1 of size 0.
    Changes leave old places behind, so each is checked when its turn comes."""

    def __init__(self, sizes: np.ndarray, bins: np.ndarray, most: int):
        self.most, self.sizes, self.bins = most, sizes.tolist(), bins.tolist()
        self.fill = np.bincount(bins, weights=sizes).astype(np.int64).tolist()
        self.items: list[set[int]] = [set() for _ in self.fill]
        for item, b in enumerate(self.bins):
            self.items[b].add(item)

    def open_all(self) -> None:
        self.places: list[list[tuple[int, int, int]]] = [[] for _ in range(self.most + 1)]
        self.least = np.full(self.most + 1, self.most + 1)  # size of the first of each heap
        for b in range(len(self.fill)):
            self.open(b)

    def open(self, b: int) -> None:
        room = self.most - self.fill[b]
        if room and self.fill[b]:
            for size, item in [(0, -1), *((self.sizes[item], item) for item in self.items[b])]:
                heapq.heappush(self.places[size + room], (size, item, b))
                self.least[size + room] = self.places[size + room][0][0]

    def improve(self, source: int) -> bool:
        """Take the step that moves most out of ``source`` into a bin at least as full; false if there is none."""
        alike: dict[int, list[int]] = {}  # a bin has room for few different sizes, so all pairs of them are tried
        for item in self.items[source]:
            alike.setdefault(self.sizes[item], []).append(item)
        groups = {size: items[:1] for size, items in alike.items()}
        for one, other in itertools.combinations_with_replacement(alike, 2):
            if one != other or len(alike[one]) > 1:
                groups.setdefault(one + other, alike[one][:2] if one == other else [alike[one][0], alike[other][0]])
        sizes = np.array(list(groups))
        while True:
            least = np.minimum.accumulate(self.least[::-1])[::-1]  # a place that takes a group takes smaller ones too
            gains = sizes - least[sizes]
            size = int(sizes[gains.argmax()])
            if gains.max() <= 0:
                return False
            takes = size + int(np.argmax(self.least[size:] == least[size]))
            leaving, item, target = self.places[takes][0]
            if (target != source and self.fill[target] >= self.fill[source] and leaving + self.most - self.fill[target] == takes
                    and (item < 0 or self.bins[item] == target)):
                break
            heapq.heappop(self.places[takes])
            self.least[takes] = self.places[takes][0][0] if self.places[takes] else self.most + 1
        for moved, old, new in [*((x, source, target) for x in groups[size]), *([(item, target, source)] if item >= 0 else [])]:
            self.items[old].remove(moved)
            self.items[new].add(moved)
            self.bins[moved] = new
        self.fill[target] += size - leaving
        self.fill[source] -= size - leaving
        self.open(target)
        return True


def swap_search(sizes: np.ndarray, bins: np.ndarray, most: int) -> np.ndarray:
    """Empty bins by moving one or two items, or swapping them for a smaller one.

    Items leave the emptiest bin for fuller ones, so each step raises the sum of
    squared fills.  The search ends at the least possible number of bins, or when
    no step is left for any bin.
    """
    least, state = -(-int(sizes.sum()) // most), Bins(sizes, bins, most)
    used, improved = len(state.fill) - state.fill.count(0), True
    while improved and used > least:
        improved = False
        state.open_all()
        waiting = [(fill, b) for b, fill in enumerate(state.fill) if 0 < fill < most]
        heapq.heapify(waiting)
        while waiting and used > least:
            fill, source = heapq.heappop(waiting)
            if fill != state.fill[source]:  # it took something in: its turn comes later
                if state.fill[source] < most:
                    heapq.heappush(waiting, (state.fill[source], source))
                continue
            while state.fill[source] and state.improve(source):
                improved = True
            used -= not state.fill[source]
            state.open(source)
    return np.array(state.bins, np.int64)


def pack_sizes(sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset in it for each size."""
    bins = np.unique(swap_search(sizes, best_fit(sizes, most), most), return_inverse=True)[1]
    order = np.argsort(bins, kind="stable")
    before = np.cumsum(sizes[order]) - sizes[order]
    first = np.r_[True, np.diff(bins[order]) != 0] if len(bins) else np.zeros(0, bool)
    offsets = np.empty(len(sizes), np.int64)
    offsets[order] = before - np.maximum.accumulate(np.where(first, before, 0))
    return bins, offsets


def pack(pieces: DataFrame, most: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every row of ``pieces`` (any columns, with a ``length`` up to ``most``) its
    ``sequence_id`` and ``offset``, in place of columns with these names.

    Pieces are dealt at random into groups of about ``group_pieces``, each packed
    in one task; a group wastes at most a sequence more than packing all at once.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # Given columns go by number meanwhile, so their names cannot clash with those used here.
    numbered = pieces.select(*[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(kept)])
    dealt = numbered.withColumn("group", F.pmod(F.xxhash64(*numbered.columns), F.lit(groups)).cast("long"))
    schema, length = StructType([*dealt.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())]), f"c{kept.index('length')}"

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = pack_sizes(rows[length].to_numpy(np.int64), most)
        return rows.assign(sequence_id=(rows["group"].to_numpy(np.int64) << 32) + bins, offset=offsets)

    return dealt.groupBy("group").applyInPandas(pack_group, schema).drop("group").toDF(*kept, "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> DataFrame:
    """Every document's pieces with their place in the packed sequences and a checksum of their ids."""
    docs = read_table(spark, folder, "documents") if docs is None else docs
    pieces = token_pieces(docs).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(keep(pieces, "token-pieces"))
