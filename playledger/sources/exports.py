"""Privacy-export files and ZIP archives: one row per object element.

A file is music history when its base name, case ignored, starts with
``endsong_`` or ``streaming_history_audio_`` and ends with ``.json``.  Its
text must be a JSON array; other music files are quarantined with a reason
(``bad_json`` or ``not_array``).  Elements that are not JSON objects are
skipped but still counted by ``position``.

Archives are unpacked on the executors, many tasks sharing the members of a
large one; members then follow exactly the same path as loose files.
"""

from __future__ import annotations

import io
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base-name rule for music-history files (applied to the lower-cased name).
MUSIC_FILE_PATTERN = r"^(endsong_|streaming_history_audio_).*\.json$"

FILE_SCAN_COLUMNS = ("listener_id", "file_id", "source_file", "uploaded_at", "position", "element")
ARCHIVE_SCAN_COLUMNS = ("listener_id", "archive_id", "source_file", "uploaded_at", "position", "element")


def base_name(path: F.Column) -> F.Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_music_file(path: F.Column) -> F.Column:
    return F.lower(base_name(path)).rlike(MUSIC_FILE_PATTERN)


#: JSON as its standard has it; the parser would take more.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: F.Column) -> F.Column:
    """Whether the whole text is one JSON value; repeated keys are allowed.

    The parser stops where a value ends, so the text goes into an array with its
    own digest behind it: only a text that is one value leaves two elements, the
    digest last.
    """
    digest = F.md5(text)
    framed = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')), "array<string>", _STRICT)
    return F.coalesce((F.size(framed) == 2) & (F.element_at(framed, -1) == digest), F.lit(False))


def _object_with_repeated_keys(text: F.Column) -> F.Column:
    """The variant of an object that a plain parse refuses: the last of equal keys counts.

    Values become texts, which readers of single fields cast back.  A string that
    spells an object counts as one here, where the element's own type is not known.
    """
    entries = F.map_entries(F.from_json(text, "map<string,string>"))
    keys = F.reverse(F.transform(entries, lambda e: e["key"]))
    last = F.filter(entries, lambda e, i: F.array_position(keys, e["key"]) == F.size(entries) - i)
    return F.when(text.startswith("{"), F.to_variant_object(F.map_from_entries(last)))


def parse_documents(docs: DataFrame) -> DataFrame:
    """Add ``texts``/``values`` (element texts and variants) and ``reject_reason``.

    ``docs`` has a ``content`` column.  Arrays give their elements, in order;
    any other document gives NULL arrays and a reason.
    """
    checked = docs.withColumn("texts", F.when(is_json(F.col("content")), F.from_json("content", "array<string>")))
    values = F.coalesce(F.from_json("content", "array<variant>"), F.transform("texts", _object_with_repeated_keys))
    # Only a document that fails as an array is looked at again, to name the reason.
    reason = F.when(F.col("texts").isNull(), F.when(is_json(F.col("content")), F.lit("not_array")).otherwise(F.lit("bad_json")))
    return (
        checked.withColumn("values", F.when(F.col("texts").isNotNull(), values))
        .withColumn("reject_reason", reason)
        .drop("content")
    )


def explode_objects(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per object element: ``position``, ``element`` text, ``value`` variant."""
    exploded = parsed.select(
        *keep,
        F.posexplode(F.arrays_zip(F.col("texts").alias("t"), F.col("values").alias("v"))).alias("position", "e"),
    )
    return exploded.where(F.schema_of_variant(F.col("e.v")).startswith("OBJECT")).select(
        *keep, "position", F.col("e.t").alias("element"), F.col("e.v").alias("value"),
    )


def music_files(files: DataFrame) -> DataFrame:
    """Landed loose files that are music history, as documents."""
    return files.where(is_music_file(F.col("path"))).select(
        "listener_id", "file_id", F.col("path").alias("source_file"), "uploaded_at", "content",
    )


_PACKED = (
    "listener_id long, archive_id long, archive_name string, uploaded_at long, member_path string, method int, "
    "crc long, size long, packed binary, problem string"
)


def _read_directory(music_pattern: str):
    """Build the function that lists each archive's music members, still packed.

    It is a closure so that it ships to the Python workers by value, with
    nothing to import there but the standard library and pandas.
    """
    music = re.compile(music_pattern)

    def packed_bytes(archive: zipfile.ZipFile, data: bytes, info: zipfile.ZipInfo) -> tuple[int, bytes]:
        archive.open(info).close()  # refuses encrypted members and headers that contradict the directory
        if info.compress_type not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
            return zipfile.ZIP_STORED, archive.read(info)  # rare methods are unpacked here
        # The local header repeats the name and has extra fields of its own.
        name, extra = struct.unpack("<HH", data[info.header_offset + 26 : info.header_offset + 30])
        start = info.header_offset + 30 + name + extra
        return info.compress_type, data[start : start + info.compress_size]

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                known = (row.listener_id, row.archive_id, row.archive_name, row.uploaded_at)
                try:
                    archive = zipfile.ZipFile(io.BytesIO(row.data))
                    infos = archive.infolist()
                except (zipfile.BadZipFile, EOFError, OSError, TypeError, ValueError) as exc:
                    yield pd.DataFrame([(*known, None, None, None, None, None, f"{type(exc).__name__}: {exc}")], columns=columns)
                    continue
                for info in infos:
                    if info.is_dir() or not music.search(info.filename.rsplit("/", 1)[-1].lower()):
                        continue
                    try:
                        method, packed = packed_bytes(archive, row.data, info)
                        out = (*known, info.filename, method, info.CRC, info.file_size, packed, None)
                    except (zipfile.BadZipFile, zlib.error, struct.error, EOFError, OSError, RuntimeError) as exc:
                        out = (*known, info.filename, None, None, None, None, f"{type(exc).__name__}: {exc}")
                    yield pd.DataFrame([out], columns=columns)

    columns = [part.split()[0] for part in _PACKED.split(", ")]
    return members


def _unpacker():
    """Build the function that unpacks members one by one; shipped by value, too."""

    def text(row) -> str | None:
        data = row.packed
        try:
            if data is not None and row.method == zipfile.ZIP_DEFLATED:
                data = zlib.decompress(data, -15)
            whole = data is not None and len(data) == row.size and zlib.crc32(data) == row.crc
            return data.decode("utf-8") if whole else None
        except (UnicodeDecodeError, zlib.error):
            return None

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, row in enumerate(batch.itertuples(index=False)):
                known = batch.iloc[at : at + 1].drop(columns=["method", "crc", "size", "packed"])
                yield known.assign(content=pd.Series([text(row)], index=known.index, dtype=object))

    return unpack


def archive_members(archives: DataFrame) -> DataFrame:
    """Music-history members of every archive: listener, archive, member path, text.

    One task reads an archive's directory and passes its members on as they are
    packed; then they are dealt out, so that many tasks unpack a large archive.
    A damaged, encrypted or not UTF-8 member has no content and an unreadable
    archive one row without a path; ``problem`` says what is wrong with them.
    """
    # Upload times travel as microseconds, which no session zone can shift.
    packed = archives.select(
        "listener_id", "archive_id", "archive_name", F.unix_micros("uploaded_at").alias("uploaded_at"), "data",
    ).mapInPandas(_read_directory(MUSIC_FILE_PATTERN), _PACKED)
    unpacked = packed.repartition("archive_id", "member_path").mapInPandas(
        _unpacker(), "listener_id long, archive_id long, archive_name string, uploaded_at long, member_path string, problem string, content string")
    return unpacked.withColumn("uploaded_at", F.timestamp_micros("uploaded_at"))


def music_members(archives: DataFrame) -> DataFrame:
    """Archive members that are music history, and unreadable archives, as documents."""
    return archive_members(archives).select(
        "listener_id", "archive_id", "archive_name",
        F.concat_ws("/", "archive_name", "member_path").alias("source_file"),
        "uploaded_at", "content", F.when(F.col("member_path").isNull(), F.col("problem")).alias("archive_problem"),
    )


def scan_export_files(files: DataFrame) -> DataFrame:
    """One row per object element of each music-history file."""
    parsed = parse_documents(music_files(files))
    return explode_objects(parsed, ["listener_id", "file_id", "source_file", "uploaded_at"]).select(*FILE_SCAN_COLUMNS)


def scan_export_archives(archives: DataFrame) -> DataFrame:
    """One row per object element of each music-history archive member."""
    parsed = parse_documents(music_members(archives))
    return explode_objects(parsed, ["listener_id", "archive_id", "source_file", "uploaded_at"]).select(*ARCHIVE_SCAN_COLUMNS)


def export_name(path: F.Column) -> F.Column:
    """The folder an unpacked export lies in: what comes before the first slash of its paths."""
    return F.when(path.contains("/"), F.substring_index(path, "/", 1)).otherwise(F.lit(""))


def export_documents(files: DataFrame, archives: DataFrame) -> DataFrame:
    """Music documents from loose files and archive members, parsed.

    Columns: listener_id, import_name, archive_id, source_file, uploaded_at,
    archive_problem, texts, values, reject_reason.  An import is one archive or
    one unpacked export folder of a listener (then without archive_id).
    """
    loose = music_files(files).drop("file_id").select(
        "listener_id", export_name(F.col("source_file")).alias("import_name"), F.lit(None).cast("long").alias("archive_id"),
        "source_file", "uploaded_at", "content", F.lit(None).cast("string").alias("archive_problem"),
    )
    packed = music_members(archives).withColumnRenamed("archive_name", "import_name")
    return parse_documents(loose.unionByName(packed))


def export_imports(files: DataFrame, archives: DataFrame) -> DataFrame:
    """Every import to be made: listener_id, import_name, archive_id, first and last upload time."""
    folders = files.groupBy("listener_id", export_name(F.col("path")).alias("import_name")).agg(
        F.min("uploaded_at").alias("started_at"), F.max("uploaded_at").alias("finished_at"))
    return folders.withColumn("archive_id", F.lit(None).cast("long")).unionByName(archives.select(
        "listener_id", F.col("archive_name").alias("import_name"), "archive_id",
        F.col("uploaded_at").alias("started_at"), F.col("uploaded_at").alias("finished_at")))
