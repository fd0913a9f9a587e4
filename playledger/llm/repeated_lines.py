"""Removing lines that say nearly what an earlier line said.

Lines are sets of words (split at white space, A-Z lower-cased).  A line goes
when an earlier one, in document and line order, has a Jaccard similarity of at
least ``threshold``; the first of each kind stays.  The join is exact:

* words are ordered by rarity, counted over all lines, and two similar sets must
  share one of their few rarest words (the prefix);
* sets of too different length, or that meet too late in their prefixes, or
  whose bitmaps differ in too many places, cannot be similar;
* what is left is confirmed on the full sets, in the tasks that hold the pairs,
  and a line found to be a repeat is compared no further.

A first round meets short descriptions of the lines; only at words where a line
met one that may be similar does a second round meet it with all its words.
For these few lines alone, and where each stands first, words are read again.

Equal lines are one entry of the join, so a line that millions of documents
share costs as much as a unique one.  Sets too small to be similar to any but an
equal one need no join.  Lines without words stay.  Null texts stay null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.tables import keep, read_table
from playledger.llm.words import find_words, mix, slices, text_bytes

THRESHOLD = 0.8
RARITY_BUCKETS = 1 << 16
SPOT_BITS = 1 << 24
ENTRY_WORDS = 1 << 19  # words of all rows in one batch of entries
BLOCK_BYTES = 1 << 22  # of rows that meet at once
PAIRS = 1 << 16  # compared in one step
_SLACK = 1e-9  # against rounding in products with the threshold
_LINE_STEP = 0x9E3779B1  # spreads line numbers over the bitmap


def line_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Names of the words of all lines that have any, with the line's index; then each line's text and number."""
    words = find_words(texts, fold=True)
    breaks = np.flatnonzero(words.data == 10)
    line = np.searchsorted(breaks, words.start)
    # A text's first line continues the count of the text before, so the text is part of the key.
    new = np.r_[True, (np.diff(line) != 0) | (np.diff(words.text) != 0)] if len(line) else np.zeros(0, bool)
    number = line - np.searchsorted(breaks, words.offsets[words.text])
    return words.names, np.cumsum(new) - 1, words.text[new], number[new]


def _line_sets(batches: Iterator[pa.RecordBatch], uses: np.ndarray) -> Iterator[tuple]:
    """Lines as sets of words: the batch, the lines' keys, texts and numbers, where each set begins, and all words' names.

    A set's words lie together, rarest first; the name settles ties, so every task sorts alike."""
    # A bucket's place among all, by its uses; words of one bucket follow each other.
    rarity = np.empty(RARITY_BUCKETS, np.uint64)
    rarity[np.argsort(uses, kind="stable")] = np.arange(RARITY_BUCKETS, dtype=np.uint64)
    for batch in slices(batches):
        names, line, text, number = line_words(batch.column("text"))
        place = rarity[(names >> np.uint64(48)).astype(np.int64)]
        if len(text) < 1 << 16:  # one number sorts faster than three
            rough = line.astype(np.uint64) << np.uint64(48) | place << np.uint64(32) | (names >> np.uint64(16)) & np.uint64(0xFFFFFFFF)
            order = np.argsort(rough)
            tied = np.flatnonzero((rough[order[1:]] == rough[order[:-1]]) & (names[order[1:]] != names[order[:-1]])) if len(order) else []
        if len(text) >= 1 << 16 or len(tied):
            order = np.lexsort((names, place, line))
        names, line = names[order], line[order]
        new = np.r_[True, (np.diff(line) != 0) | (names[1:] != names[:-1])] if len(names) else np.zeros(0, bool)
        names, line = names[new], line[new]
        edges = np.searchsorted(line, np.arange(len(text) + 1))
        sums = np.r_[np.uint64(0), np.cumsum(mix(names ^ np.uint64(0xA5A5A5A5)), dtype=np.uint64)]
        yield batch, mix(sums[edges[1:]] - sums[edges[:-1]]).view(np.int64), text, number, edges, names


def _short(names: np.ndarray) -> np.ndarray:
    return (names & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _line_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each line stands; at the end, rows that tell instead how many lines use the words of a bucket.

    Both come from one reading of the texts.  A line's key does not depend on the order of its words."""
    counts = np.zeros(RARITY_BUCKETS, np.int64)
    for batch, keys, text, number, _, names in _line_sets(batches, counts.copy()):
        counts += np.bincount((names >> np.uint64(48)).astype(np.int64), minlength=RARITY_BUCKETS)
        yield pa.RecordBatch.from_pydict({
            "line_key": pa.array(keys), "doc_id": batch.column("doc_id").take(pa.array(text)), "version": batch.column("version").take(pa.array(text)),
            "line": pa.array(number.astype(np.int32)), "uses": pa.nulls(len(keys), pa.int64())})
    met = np.flatnonzero(counts)
    none = pa.nulls(len(met), pa.int32())
    yield pa.RecordBatch.from_pydict({"line_key": pa.array(met), "doc_id": none.cast(pa.int64()), "version": none, "line": none, "uses": pa.array(counts[met])})


def word_rarity(places: DataFrame) -> np.ndarray:
    """Lines that use the words of each of ``RARITY_BUCKETS`` buckets by name, from the rows of ``_line_places``."""
    rows = places.where("uses IS NOT NULL").groupBy("line_key").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(RARITY_BUCKETS, np.int64)
    counts[rows.column("line_key").to_numpy()] = rows.column("uses").to_numpy()
    return counts


def spot_bitmap(places: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit set for each place (``version``, ``line``); places that share a bit are told apart later."""
    spot = F.col("version").cast("long").bitwiseXOR(F.col("line").cast("long") * F.lit(_LINE_STEP)).bitwiseAND(F.lit(SPOT_BITS - 1))
    rows = (places.select(spot.alias("spot")).selectExpr("shiftright(spot, 6) AS at", "shiftleft(1L, cast(spot & 63 AS int)) AS bits")
            .groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow())
    bitmap = np.zeros(SPOT_BITS // 64, np.int64)
    bitmap[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return bitmap


def _lines_at(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The texts of the lines whose place may be among the ``wanted`` (see ``spot_bitmap``)."""
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        breaks = np.flatnonzero(data == 10)
        # A line ends at a line feed or with its text.
        end = np.r_[breaks, offsets[1:]]
        text = np.r_[np.searchsorted(offsets, breaks, side="right") - 1, np.arange(batch.num_rows)]
        order = np.lexsort((end, text))
        end, text = end[order], text[order]
        number = np.arange(len(text)) - np.searchsorted(text, text)
        start = np.where(number == 0, offsets[text], np.r_[0, end[:-1] + 1])
        # The same number as in spot_bitmap.
        spot = (batch.column("version").to_numpy().astype(np.int64)[text] ^ number * _LINE_STEP) & (SPOT_BITS - 1)
        row = np.flatnonzero((wanted[spot >> 6] >> (spot & 63)) & 1)
        whole = data.tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([whole[a:b] for a, b in zip(start[row].tolist(), end[row].tolist())], pa.large_binary()).cast(pa.large_string())], names=["text"])


def _line_contents(batches: Iterator[pa.RecordBatch], uses: np.ndarray, wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Keys and words of the lines that may stand at ``wanted`` places."""
    for _, keys, _, _, edges, names in _line_sets(_lines_at(batches, wanted), uses):
        words = _short(names)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array([words[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())], names=["line_key", "words"])


def _prefix(size: np.ndarray, threshold: float) -> np.ndarray:
    return size - np.ceil(threshold * size - _SLACK).astype(np.int64) + 1


def _prefix_words(size: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Each set's row, once for every word of its prefix, and the word's place in the set.

    Sets that one more word would make too different have none: only an equal set is similar to them."""
    every = np.repeat(np.arange(len(size)), np.where(size >= threshold * (size + 1) - _SLACK, _prefix(size, threshold), 0))
    return every, np.arange(len(every)) - np.searchsorted(every, every)


def _meeting(word: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Word and size in one number, by which Spark sorts much faster than by two columns."""
    return word.view(np.int32).astype(np.int64) << 32 | size


def _meet(rows: DataFrame) -> DataFrame:
    """Bring rows with a common word together, by size."""
    return rows.repartition(F.shiftright("meeting", 32)).sortWithinPartitions("meeting")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Small batches together, so that each step of a comparison has many rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= BLOCK_BYTES:
            yield held
            held = []
    if held:
        yield held


def _bitmaps(words: np.ndarray, size: np.ndarray) -> np.ndarray:
    """128 bits for each set of words, as two numbers: one bit for each word, which others may share."""
    grid = np.zeros((len(size), 128), np.uint8)
    grid[np.repeat(np.arange(len(size)), size), (words * np.uint32(0x9E3779B1)) >> np.uint32(25)] = 1
    return np.packbits(grid, axis=1).view(np.int64)


def _described(batches: Iterator[pa.RecordBatch], uses: np.ndarray, threshold: float) -> Iterator[pa.RecordBatch]:
    """A row for each prefix word of each line, with a bitmap of the line's words; equal lines of a batch count once."""
    for _, keys, _, _, edges, names in _line_sets(batches, uses):
        size, words = np.diff(edges), _short(names)
        bitmap = _bitmaps(words, size)
        one = np.unique(keys, return_index=True)[1]
        every, places = _prefix_words(size[one], threshold)
        for at in range(0, len(every), ENTRY_WORDS):
            row, place = one[every[at : at + ENTRY_WORDS]], places[at : at + ENTRY_WORDS]
            yield pa.RecordBatch.from_pydict({
                "meeting": pa.array(_meeting(words[edges[row] + place], size[row])), "place": pa.array(place.astype(np.int32)),
                "line_key": pa.array(keys[row]), "low": pa.array(bitmap[row, 0]), "high": pa.array(bitmap[row, 1])})


def _whole(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """A row with all words of a line for each of its ``shared`` words, at which it may have a similar line.

    Long lines have many such rows, so batches are cut by the words they hold."""
    for batch in batches:
        size = pa.compute.binary_length(batch.column("words")).to_numpy() // 4
        words = np.frombuffer(b"".join(batch.column("words").to_pylist()), np.uint32)
        start = np.cumsum(size) - size
        every, places = _prefix_words(size, threshold)
        shared = batch.column("shared")
        owner = np.repeat(np.arange(len(size)), pa.compute.list_value_length(shared).to_numpy())
        met = owner << 32 | shared.flatten().to_numpy().view(np.uint32).astype(np.int64)
        useful = np.isin(every << 32 | words[start[every] + places].astype(np.int64), met)
        every, places = every[useful], places[useful]
        cuts = np.flatnonzero(np.diff(np.cumsum(size[every], dtype=np.int64) // ENTRY_WORDS)) + 1
        for row, place in zip(np.split(every, cuts), np.split(places, cuts)):
            yield pa.RecordBatch.from_pydict({
                "meeting": pa.array(_meeting(words[start[row] + place], size[row])), "place": pa.array(place.astype(np.int32)),
                **{name: batch.column(name).take(pa.array(row)) for name in ("line_key", "position", "words")}})
        pa.default_memory_pool().release_unused()


def _by_word(batches: Iterator[pa.RecordBatch], threshold: float, bitmaps: Callable, similar: Callable) -> Iterator[pa.Table]:
    """Meet every two lines with a common prefix word once; rows come sorted by word and size.

    Lines still long enough to match the next block are carried over.
    ``bitmaps(rows)`` gives the two halves of each line's bitmap.  ``similar(rows, i, j, need)`` gets the pairs that
    pass the length, place and bitmap filters, and how many words they must share."""
    carried = None
    for block in _blocks(batches):
        rows = pa.Table.from_batches(block if carried is None else [*carried.to_batches(), *block]).combine_chunks()
        if not rows.num_rows:
            continue
        meeting = rows.column("meeting").to_numpy()
        # Equal lines of several batches count once; the first stays, so those carried over do.
        one = np.unique(mix(meeting.view(np.uint64)) ^ rows.column("line_key").to_numpy().view(np.uint64), return_index=True)[1]
        if len(one) < rows.num_rows:
            rows = rows.take(pa.array(np.sort(one))).combine_chunks()
            meeting = rows.column("meeting").to_numpy()
        word, size = meeting >> 32, meeting & 0xFFFFFFFF
        low, high = bitmaps(rows)
        rest, share = size - rows.column("place").to_numpy(), threshold / (1 + threshold) * size - _SLACK / 2
        # Partners of a line follow it, up to the longest that can be similar; those carried over have met each other.
        begin = np.maximum(np.arange(1, len(size) + 1), 0 if carried is None else carried.num_rows)
        longest = np.floor((size + _SLACK) / threshold).astype(np.int64)
        count = np.maximum(np.searchsorted(meeting, word << 32 | longest, side="right") - begin, 0)
        left = np.flatnonzero(count)
        for some in np.split(left, np.flatnonzero(np.diff(np.cumsum(count[left]) // PAIRS)) + 1):
            times = count[some]
            i = np.repeat(some, times)
            j = np.arange(len(i)) + np.repeat(begin[some] - np.cumsum(times) + times, times)
            need = np.repeat(share[some], times) + share[j]
            fits = np.flatnonzero((rest[j] >= need) & (np.repeat(rest[some], times) >= need))
            i, j, need = i[fits], j[fits], np.ceil(need[fits])
            most = size[i] + size[j] - 2 * need
            apart = np.bitwise_count((low[i] ^ low[j]).view(np.uint64))
            near = np.flatnonzero(apart <= most)  # half of the bitmap tells most pairs apart
            near = near[apart[near] + np.bitwise_count((high[i[near]] ^ high[j[near]]).view(np.uint64)) <= most[near]]
            if len(near):
                similar(rows, i[near], j[near], need[near])
        yield rows
        carried = rows.filter(pa.array((word == word[-1]) & (size >= threshold * size[-1] - _SLACK)))


def _candidates(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    met = np.zeros(0, bool)  # which rows of the batch have a similar one

    def similar(rows, i, j, need):
        nonlocal met
        if not len(met):
            met = np.zeros(rows.num_rows, bool)
        met[i] = met[j] = True

    for rows in _by_word(batches, threshold, lambda rows: (rows.column("low").to_numpy(), rows.column("high").to_numpy()), similar):
        if met.any():
            word = (rows.column("meeting").to_numpy()[met] >> 32).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(rows.column("line_key").to_numpy()[met]), pa.array(word)], names=["line_key", "word"])
        met = np.zeros(0, bool)


def _repeats(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    gone: set[int] = set()

    def similar(rows, i, j, need):
        key, first = rows.column("line_key").to_numpy(), rows.column("position").to_numpy()
        later = np.where(first[i] > first[j], key[i], key[j])
        words = rows.column("words").chunk(0)
        for a, b, k, least in zip(i.tolist(), j.tolist(), later.tolist(), need.tolist()):
            if k not in gone:
                both = np.concatenate([np.frombuffer(words[x].as_buffer(), np.uint32) for x in (a, b)])
                both.sort()
                if (both[1:] == both[:-1]).sum() >= least:
                    gone.add(k)

    def bitmaps(rows):
        words = np.frombuffer(b"".join(rows.column("words").to_pylist()), np.uint32)
        return _bitmaps(words, rows.column("meeting").to_numpy() & 0xFFFFFFFF).T.copy()

    for rows in _by_word(batches, threshold, bitmaps, similar):
        if gone:
            yield pa.RecordBatch.from_arrays([pa.array(sorted(gone), pa.int64())], names=["line_key"])
        word = rows.column("meeting").to_numpy() >> 32
        gone &= set(rows.column("line_key").to_numpy()[word == word[-1:]].tolist())


def remove_repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without repeated lines; other columns stay, and ``n_removed`` counts the lines taken out.

    Rows that share an id but not a text are separate documents."""
    others = [name for name in docs.columns if name not in ("text", "n_removed")]
    spark, columns = docs.sparkSession, [name for name in docs.columns if name != "n_removed"]
    # Given columns lie in a struct, where their names cannot clash with those used here.
    docs = docs.select(F.struct(*[F.col(f"`{name}`") for name in others]).alias("row"), F.col("doc_id").cast("long"), "text", F.hash("text").alias("version"))
    texts = docs.select("doc_id", "version", "text")
    # The words of all lines would take more room than the texts, so they are read anew where they are needed.
    places = keep(texts.mapInArrow(_line_places, "line_key long, doc_id long, version int, line int, uses long"), "lines")
    uses = spark.sparkContext.broadcast(word_rarity(places))
    lines = places.where("uses IS NULL").drop("uses")
    place = F.struct("doc_id", "version", "line")

    light = _meet(texts.mapInArrow(lambda batches: _described(batches, uses.value, threshold), "meeting long, place int, line_key long, low long, high long"))
    met = (light.mapInArrow(lambda batches: _candidates(batches, threshold), "line_key long, word int")
           .groupBy("line_key").agg(F.collect_set("word").alias("shared")))
    # Of lines that stand alone and are similar to none, nothing more is asked.
    firsts = keep(lines.groupBy("line_key").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
                  .join(met, "line_key", "left").where("copies > 1 OR shared IS NOT NULL"), "similar-lines")
    candidates = firsts.where("shared IS NOT NULL").drop("copies")
    wanted = spark.sparkContext.broadcast(spot_bitmap(candidates.select("first.version", "first.line")))

    # Places become numbers whose order is that of the documents and lines.
    contents = texts.mapInArrow(lambda batches: _line_contents(batches, uses.value, wanted.value), "line_key long, words binary")
    ordered = keep(candidates.join(contents, "line_key").dropDuplicates(["line_key"]).sort("first", "line_key")
                   .select("line_key", "words", "shared", F.monotonically_increasing_id().alias("position")), "line-order")
    heavy = _meet(ordered.mapInArrow(lambda batches: _whole(batches, threshold), "meeting long, place int, line_key long, position long, words binary"))
    similar = heavy.mapInArrow(lambda batches: _repeats(batches, threshold), "line_key long").distinct().withColumn("similar", F.lit(True))

    marked = firsts.drop("shared").join(similar, "line_key", "left").filter("copies > 1 OR similar")
    gone = (lines.join(marked, "line_key").filter(F.col("similar").isNotNull() | (place != F.col("first")))
            .groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version")).agg(F.collect_set("line").alias("gone")))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("version") == F.col("_version"))
    # Line numbers take a small part of the room that the texts beside them take, so a hash table of them fits where a part of the texts does.
    # Lines are a column of their own, so that a text is split once and not anew for each line that stays.
    joined = docs.join(gone.hint("shuffle_hash"), same, "left").withColumn("_lines", F.when(F.col("gone").isNotNull(), F.split("text", "\n", -1)))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n"))
    removed = F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_removed")
    return joined.select(*[text.alias("text") if name == "text" else F.col(f"row.`{name}`") for name in columns], removed)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one nearly holds."""
    return remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
