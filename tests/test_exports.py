"""The export import against a plain-Python reading of the same files."""

from __future__ import annotations

import hashlib
import io
import json
import uuid
import zipfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from playledger.plans import loads
from playledger.session import checkpoint_root
from playledger.sinks.warehouse import Warehouse
from playledger.sources.landed import landed_path, read_landed


def _music(name: str) -> bool:
    base = name.rsplit("/", 1)[-1].lower()
    return base.startswith(("endsong_", "streaming_history_audio_")) and base.endswith(".json")


def _documents(folder):
    docs = []
    for row in pq.read_table(landed_path(folder, "export_files")).to_pylist():
        if _music(row["path"]):
            docs.append((row["listener_id"], row["path"], row["uploaded_at"], row["content"]))
    for row in pq.read_table(landed_path(folder, "export_archives")).to_pylist():
        archive = zipfile.ZipFile(io.BytesIO(row["data"]))
        for info in archive.infolist():
            if not info.is_dir() and _music(info.filename):
                docs.append((row["listener_id"], f"{row['archive_name']}/{info.filename}", row["uploaded_at"],
                             archive.read(info).decode("utf-8")))
    return docs


def _filled(e, current, legacy):
    v = e.get(current)
    return v if v not in (None, "") else (e.get(legacy) if e.get(legacy) not in (None, "") else None)


def _expected(folder):
    rows, rejects = [], set()
    for listener, source, uploaded, content in _documents(folder):
        try:
            parsed = json.loads(content)
        except ValueError:
            rejects.add((listener, source, None, "bad_json"))
            continue
        if not isinstance(parsed, list):
            rejects.add((listener, source, None, "not_array"))
            continue
        for pos, e in enumerate(parsed):
            if not isinstance(e, dict):
                continue
            track = _filled(e, "master_metadata_track_name", "trackName")
            artist = _filled(e, "master_metadata_album_artist_name", "artistName")
            when = _filled(e, "ts", "endTime")
            if track is None or artist is None or when is None:
                continue
            try:
                instant = datetime.fromisoformat(when.replace("Z", "+00:00"))
            except ValueError:
                instant = None
            if instant is None or instant.tzinfo is None:
                rejects.add((listener, source, pos, "time_without_zone"))
                continue
            ms = e["ms_played"] if "ms_played" in e else e.get("msPlayed")
            parts = [instant.isoformat(), e.get("spotify_track_uri") or "", str(track).strip().casefold(),
                     str(artist).strip().casefold(), str(ms) if ms else ""]
            key = hashlib.sha256("\x1f".join(parts).encode()).hexdigest()
            rows.append((uploaded, source, pos, listener, key))
    first = {}
    for uploaded, source, pos, listener, key in sorted(rows):
        first.setdefault((listener, key), source)
    return first, rejects


@pytest.mark.parametrize("which", ["small", "odd"])
def test_import_matches_python_reading(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    expected, expected_rejects = _expected(folder)
    wh = Warehouse(spark, f"{checkpoint_root(spark)}/test-wh-{uuid.uuid4().hex}")
    files, archives = read_landed(spark, folder, "export_files"), read_landed(spark, folder, "export_archives")
    loads.import_streaming_history(wh, files, archives)
    got = {(r.listener_id, r.event_key): r.source_file for r in loads.export_history_table(wh).collect()}
    assert got == expected
    got_rejects = {(r.listener_id, r.source_file, r.position, r.reason) for r in loads.export_rejects_table(wh).collect()}
    assert got_rejects == expected_rejects
    again = loads.import_streaming_history(wh, files, archives)
    assert again.inserted == 0
    counts = loads.latest_file_counts(wh).collect()
    assert sum(r.inserted_count for r in counts) == len(expected)
