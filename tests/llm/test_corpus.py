"""Corpus operators against brute force, exact round trips and odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from playledger.llm import close_vectors as close_vectors_module
from playledger.llm import repeated_lines
from playledger.llm.close_vectors import close_vectors
from playledger.llm.decontamination import find_leaks
from playledger.llm.languages import identify_languages
from playledger.llm.near_duplicates import band_names, band_rows, near_duplicates, slot_minima
from playledger.llm.packing import best_fit, pack, swap_search, token_pieces
from playledger.llm.page_text import Shapes, extract_text, induce, main_text, parse
from playledger.llm.quality import score_quality
from playledger.llm.repeated_lines import remove_repeated_lines
from playledger.llm.repeated_passages import remove_repeated_passages
from playledger.llm.toxicity import best_segments, toxic_passages

SCHEMA = "doc_id long, text string, lang string, sequence_id string"
ODD = [(None, "a b c d e f", None, "x"), (900, None, None, None), (901, "", "en", ""), (902, " \n\t ", "en", ""), (903, "word", None, ""),
       (904, "same row", "en", ""), (904, "same row", "en", ""), (904, "other text of the same id", "en", "")]


def _texts(count: int, seed: int = 5) -> list[tuple]:
    """Near copies of a few texts, with repeated lines."""
    draw = random.Random(seed)
    words = [f"{a}{b}" for a in "ka lo mi nu re".split() for b in "ta so vi du pe".split()] * 2 + [f"w{i}" for i in range(400)]
    bases = [[draw.choice(words) for _ in range(draw.randint(30, 120))] for _ in range(6)]
    rows = []
    for i in range(count):
        text = list(draw.choice(bases))
        for _ in range(draw.randint(0, 6)):
            text[draw.randrange(len(text))] = draw.choice(words)
        rows.append((i, "\n".join(" ".join(text[k : k + 15]) for k in range(0, len(text), 15)), "en", ""))
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*_texts(120), *ODD], SCHEMA)


def _jaccard(a: frozenset, b: frozenset) -> float:
    return len(a & b) / len(a | b)


def test_near_duplicates_match_brute_force(docs):
    found = {r.doc_id: r for r in near_duplicates(docs, 3, 85).collect() if r.doc_id is not None and r.doc_id < 900}
    sets = {}
    for i, text, *_ in _texts(120):
        words = text.split()
        sets[i] = frozenset(zip(words, words[1:], words[2:]))
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            group[i] = min(group[j] for j in sets if _jaccard(sets[i], sets[j]) >= 0.85)
    assert {i: r.component_id for i, r in found.items()} == group
    assert all(found[i].n_shingles == len(sets[i]) for i in sets)


@pytest.mark.parametrize("threshold", [80, 85])
def test_pairs_at_the_threshold_share_a_bucket(threshold):
    draw = np.random.default_rng(8)
    apart = round(1000 * (100 - threshold) / 200)
    missed = 0
    for _ in range(3000):
        names = draw.integers(0, 1 << 64, 1000, np.uint64)
        pair = [np.sort(names[apart:]), np.sort(names[: 1000 - apart])]
        one, other = band_names(slot_minima(np.concatenate(pair), np.array([0, 1000 - apart, 2000 - 2 * apart])), band_rows(threshold))
        missed += not (one == other).any()
    assert missed <= 1


def test_repeated_passages_match_brute_force(docs):
    seen, expected = {}, {}
    for i, text, *_ in _texts(120):
        words, gone = text.split(), set()
        for k in range(len(words) - 19):
            if seen.setdefault(tuple(words[k : k + 20]), (i, k)) != (i, k):
                gone.update(range(k, k + 20))
        expected[i] = hashlib.sha256(" ".join(w for k, w in enumerate(words) if k not in gone).encode()).hexdigest()
    rows = remove_repeated_passages(docs).collect()
    assert len(rows) == 120 + len(ODD)
    assert {r.doc_id: hashlib.sha256(r.text.encode()).hexdigest() for r in rows if r.doc_id is not None and r.doc_id < 900} == expected


def test_repeated_lines_match_brute_force(docs):
    seen, expected = [], {}
    for i, text, *_ in _texts(120):
        left = []
        for line in text.split("\n"):
            words = frozenset(line.split())
            if not any(_jaccard(words, other) >= 0.8 for other in seen):
                left.append(line)
            seen.append(words)
        expected[i] = "\n".join(left)
    rows = remove_repeated_lines(docs).collect()
    assert len(rows) == 120 + len(ODD)
    assert {r.doc_id: r.text for r in rows if r.doc_id is not None and r.doc_id < 900} == expected


def test_short_repeated_lines_go(spark):
    texts = ["Yes.\n\nAll rights reserved.\none two three four", "all rights reserved.\nNo.\n\nyes.", "one two three four five\nAll rights\nfour three two", None]
    rows = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in rows} == {0: (texts[0], 0), 1: ("No.\n", 2), 2: ("All rights\nfour three two", 1), 3: (None, 0)}


def test_similar_lines_are_found_wherever_they_stand(spark):
    line = " ".join(f"w{i}" for i in range(20))
    near, other = line.replace("w3 ", "x "), " ".join(f"v{i}" for i in range(20))
    texts = ["", "\n\n" + near, None, "\n", near + "\n" + other + "\n", line, "a\r\n" + other.replace("v7 ", "") + "\nlast", "\n" + line + "\n\n"]
    rows = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)).collect()
    assert [r.text for r in sorted(rows, key=lambda r: r.doc_id)] == ["", texts[1], None, "\n", other + "\n", "", "a\r\nlast", "\n\n"]


def test_two_lines_are_compared_once_at_a_word(monkeypatch):
    monkeypatch.setattr(repeated_lines, "BLOCK_BYTES", 1)
    keys = [1, 2, 2, 3, 1, 4, 5, 3]  # equal lines of several batches
    rows = pa.RecordBatch.from_pydict({"meeting": pa.array([7 << 32 | 10] * 8), "place": pa.array([0] * 8, pa.int32()), "line_key": pa.array(keys)})
    pairs = []

    def similar(rows, i, j, need):
        key = rows.column("line_key").to_numpy()
        pairs.extend(tuple(sorted(pair)) for pair in zip(key[i].tolist(), key[j].tolist()))

    same = np.zeros(8, np.int64)
    for _ in repeated_lines._by_word((rows.slice(at, 2) for at in range(0, 8, 2)), 0.8, lambda rows: (same[:rows.num_rows], same[:rows.num_rows]), similar):
        pass
    assert sorted(pairs) == list(itertools.combinations(range(1, 6), 2))


def test_columns_named_like_inner_ones_stay_with_repeated_lines(spark):
    docs = spark.createDataFrame([(1, "a b\nA B", 5, "x", "y", 9), (2, "c", 6, None, "z", 9)], "doc_id int, text string, version int, gone string, row string, n_removed int")
    rows = remove_repeated_lines(docs)
    assert sorted(map(tuple, rows.collect())) == [(1, "a b", 5, "x", "y", 1), (2, "c", 6, None, "z", 0)]
    assert rows.columns == docs.columns and dict(rows.dtypes)["doc_id"] == "int"


def test_packing_is_a_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack(token_pieces(docs, most=64), 64).collect()
    for i, text, *_ in _texts(120):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert all(r.length == 64 for r in own[1:])
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64


def _steps(bins: list[list[int]], most: int):
    """Every move of one or two items, or swap of them for one, that makes a fuller bin fuller still."""
    for source, target in itertools.permutations(filter(None, bins), 2):
        if sum(target) >= sum(source):
            for group in [*((x,) for x in source), *itertools.combinations(source, 2)]:
                for back in [0, *target]:
                    if back < sum(group) <= most - sum(target) + back:
                        yield source, target, group, back


def test_packing_search_leaves_no_step():
    draw = np.random.default_rng(3)
    for most, low, high, count in [(30, 8, 20, 40), (100, 26, 45, 60), (64, 1, 64, 50), (20, 1, 6, 80), (50, 17, 26, 33), (9, 5, 9, 12), (9, 9, 10, 1)]:
        for _ in range(6):
            sizes = draw.integers(low, high, count)
            first = best_fit(sizes, most)
            found = swap_search(sizes, first, most)
            bins = [sizes[found == b].tolist() for b in range(first.max() + 1)]
            used = sum(map(bool, bins))
            assert sum(map(len, bins)) == count and max(map(sum, bins)) <= most and used <= first.max() + 1
            assert used == -(-sizes.sum() // most) or not list(_steps(bins, most))


def test_packing_search_empties_bins_that_best_fit_fills():
    sizes = np.random.default_rng(1).integers(600, 1200, 300)
    first = best_fit(sizes, 2048)
    assert len(np.unique(swap_search(sizes, first, 2048))) < len(np.unique(first))


def test_packing_keeps_columns_named_like_inner_ones(spark):
    rows = pack(spark.createDataFrame([(3, "a", 7), (4, "b", None)], "length long, _group string, `odd.name` long"), 8).collect()
    assert sorted((r["_group"], r["odd.name"] or 0) for r in rows) == [("a", 7), ("b", 0)] and len({r.sequence_id for r in rows}) == 1


def test_reordered_benchmark_passages_are_found(spark):
    first, second = "one two three four five six seven eight".split(), "red green blue black white brown pink grey".split()
    items = spark.createDataFrame([(1, " ".join(first + second)), (2, "too short"), (3, None)], "item_id long, text string")
    texts = [(1, "Before " + " ".join(second).upper() + " between " + " ".join(first)), (2, " ".join(first)), (3, None), (4, "too short")]
    rows = find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), items).collect()
    assert [(r.doc_id, r.item_id, r.coverage, len(r.tiles)) for r in rows] == [(1, 1, 1.0, 2)]


def test_close_vectors_match_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(10, 16))
    vectors = np.repeat(base, 6, axis=0) + draw.normal(size=(60, 16)) * 0.15
    odd = [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [1.0, None]), (104, []), (105, vectors[0].tolist()), (105, vectors[0].tolist())]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    found = close_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(found) == len(rows)
    every = np.vstack([vectors, vectors[:1], vectors[:1]])
    unit = every / np.linalg.norm(every, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert {r.vec_id: r.n_links for r in found if r.vec_id < 60} == dict(enumerate(links[:60].tolist()))
    assert all(r.n_links == 0 and r.kept for r in found if 100 <= r.vec_id < 105)


def test_close_vectors_in_many_blocks_store_nothing_a_tile(spark, monkeypatch, capsys):
    monkeypatch.setattr(close_vectors_module, "BLOCK_NUMBERS", 64)
    draw = np.random.default_rng(5)
    vectors = np.repeat(draw.normal(size=(12, 8)), 8, axis=0) + draw.normal(size=(96, 8)) * 0.15
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    found = close_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate((near.sum(axis=1) - 1).tolist()))
    blocks = spark.range(9).selectExpr("8L AS width", "id AS block", "binary('') AS unit")
    tiles = close_vectors_module._tiles(blocks, 9)
    assert tiles.count() == 45
    tiles.explain()
    plan = capsys.readouterr().out
    # Blocks are shuffled before they are paired, never after.
    assert "CartesianProduct" in plan and "Exchange" not in plan.split("CartesianProduct")[0]


def test_page_text_keeps_the_article_only(spark):
    page = ('<body><header>Site</header><nav><a>Menu</a></nav><article><h1>A &amp; B</h1><p>One <i>t</i>wo<br>three<p>Four</article>'
            '<div class="comments"><p>Nice</p></div><script>"<p>"</script><footer>End</footer>')
    assert main_text(page) == "A & B\n\nOne two three\n\nFour"
    assert main_text("") == "" and main_text("<p a='") == ""
    pages = [f"<div class=x><p>Always the same words</p><p>Story {i} of many</p></div>" for i in range(8)]
    template, container = induce(pages)
    assert template == ["div.x>p|Always the same words"] or "Always the same words" in template[0]
    rows = [(i, "http://a.example/x", p) for i, p in enumerate(pages)] + [(9, None, None)]
    texts = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {i: f"Story {i} of many" for i in range(8)} | {9: ""}


def test_the_common_container_decides_over_article_elements():
    body = "<h1>Title {0}</h1><div class=text><p>Body {0} says a good deal more than any card does.</p><p>It ends with {0}.</p></div>"
    card = "<article class=card><p>Teaser {0}</p></article>"
    pages = [f"<body><div class=story>{body}</div>{card}</body>".format(i) for i in range(8)]
    template, container = induce(pages)
    assert main_text(pages[3], frozenset(template), container) == "Title 3\n\nBody 3 says a good deal more than any card does.\n\nIt ends with 3."
    pages = [f"<body><article><h1>Title {i}</h1><div><p>Text {i}</p></div></article><div><p>Other {i}</p></div></body>" for i in range(8)]
    template, container = induce(pages)
    assert main_text(pages[3], frozenset(template), container) == "Title 3\n\nText 3"


def test_near_copies_keep_their_article(spark):
    story = "<p>The same long story is told on every one of these pages, word for word.</p><p>It has a second part that is also the same on all of them.</p>"
    page = "<div class=x><div class=y>Notice</div><div class=z>{}</div></div>"
    copies = [page.format(f"{story}<p>Day {i}</p>") for i in range(300)]
    others = [page.format(f"<p>Story {'abcdefghijkl'[i] * 9} differs from all of the others in each of its words.</p>") for i in range(12)]
    rows = [(i, f"http://{host}.example/{i}", p) for host, some in (("a", copies + others), ("b", copies)) for i, p in enumerate(some)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    told = re.sub("<p>|</p>", "", story.replace("</p><p>", "\n\n"))
    texts = {(r.url[7], r.page_id): r.text for r in found}
    assert all(texts["a", i] == f"{told}\n\nDay {i}" for i in range(300))
    assert all(texts["a", 300 + i].startswith("Story ") for i in range(12))
    assert all(told in texts["b", i] for i in range(300))


@pytest.mark.parametrize("page", [
    '<article class="post category-social-media"><p>The story</p></article><div class=menu>Menu</div>',
    '<div class="content has-sidebar"><p>The story</p><div class=comments><p>Comment one</p><p>Comment two</p></div></div><div class=menu>Menu</div>',
    '<div class="content has-sidebar"><article><p>The story</p></article><ol class=comments><li><article>A much longer comment</article></ol></div>',
    '<div><p>The story</p></div><div class=comments><p>A much longer comment</p></div>',
])
def test_names_do_not_drop_the_main_body(page):
    assert main_text(page) == "The story"


@pytest.mark.parametrize("page", [
    '<div style="overflow:hidden"><p>The story</p></div>',
    '<article data-title="The hidden valley"><p>The story</p></article>',
    '<article data-role="banner"><p>The story</p></article>',
    '<form id="page"><nav>Menu</nav><div><p>The story</p></div><div class="comments"><p>Nice</p></div></form>',
    '<article><p>The story</p><form><p>Your address</p></form></article><form>Name <input></form>',
    '<p hidden>Later</p><p>The story</p><p aria-hidden = "true">Icon</p>',
])
def test_attributes_and_forms_are_read_as_they_are_meant(page):
    assert main_text(page) == "The story"


def test_a_form_to_fill_in_is_no_article():
    assert main_text("<form>Name <input> Password <input></form>") == ""


@pytest.mark.parametrize("count", [2, 3, 5])
def test_hosts_with_few_pages_have_a_template(count):
    pages = [f"<div class=top>Always the same words</div><div class=x><h1>Title {i}</h1><p>Story {i} of many that are told here</p></div>" for i in range(count)]
    template, container = induce(pages)
    assert template == ["div.top|Always the same words"] and container == "div.x"
    assert main_text(pages[1], frozenset(template), container) == "Title 1\n\nStory 1 of many that are told here"


def test_few_near_copies_keep_their_article():
    story = "<p>The same long story is told on both of these pages, word for word.</p><p>It has a second part that is also the same.</p>"
    assert induce([f"<div class=x>{story}<p>Changed on day {i}</p></div>" for i in range(2)]) == ([], None)


def test_a_body_of_named_parts_stays_whole():
    assert main_text("".join(f'<div class="text-widget">Part {i}</div>' for i in range(4))) == "Part 0\n\nPart 1\n\nPart 2\n\nPart 3"


def test_large_pages_show_their_template():
    parts = ["<p>Part {0} of {1}</p>", "<div><p>Part {0} of {1}</p></div>", "<ul><li>Part {0} of {1}<li>More</ul>"]
    pages = ["<div class=x><div class=y>Always the same words</div>" + "".join(parts[(k * k + i) % 3].format(k, i) for k in range(900 + 40 * i)) + "</div>" for i in range(8)]
    template, container = induce(pages)
    assert "div.x>div.y|Always the same words" in template and container == "div.x"


def test_tree_matching_shares_most_nodes():
    def most(a, b):
        if a.kind != b.kind:
            return 0
        best = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
        for i, x in enumerate(a.children):
            for j, y in enumerate(b.children):
                best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + most(x, y))
        return best[-1][-1] + 1

    draw = random.Random(6)

    def page(depth):
        return "".join(f"<{t}>{page(depth - 1)}</{t}>" for t in draw.choices(["div", "section", "b"], k=draw.randint(0, 5))) if depth else ""

    for _ in range(60):
        a, b, shapes = parse(page(4)), parse(page(4)), Shapes()
        shapes.add(a)
        shapes.add(b)
        assert len(list(shapes.match(a, b))) == most(a, b)


def test_segments_are_maximal():
    assert best_segments([0, 1, 50], [3.0, 2.0, 4.0], -0.5) == [(0, 1, 5.0), (50, 50, 4.0)]
    assert best_segments([], []) == []


def test_scores_tell_held_out_texts_apart(spark):
    draw = random.Random(1)
    words = [f"w{i}" if i % 3 else f"x{i}y" for i in range(200)]
    rows = []
    for i in range(400):
        text = [draw.choice("abcdefgh") * 2 + draw.choice(words).strip("0123456789") + draw.choice("abcdefgh") for _ in range(40)]
        if i % 4 == 0:
            text[7] = "nastyword"
        rows.append((i, " ".join(text) if i % 2 else " ".join(text).upper() + "!!", "aa", ""))
    docs = spark.createDataFrame([*rows, *ODD], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 300)], "doc_id long, label int")
    toxic = {r.doc_id: r.score for r in toxic_passages(docs, labels).collect()}
    assert all((toxic[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400))
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 300)], "doc_id long, label int")
    quality = {r.doc_id: r.score for r in score_quality(docs, labels).collect()}
    assert all((quality[i] >= 0.5) == (i % 2 == 1) for i in range(300, 400))


def test_names_in_a_copied_insult_are_not_toxic(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghiklmnoprstu", k=7)) for _ in range(300)]
    texts = [draw.choices(words, k=40) for _ in range(400)]
    for text in texts[:60]:
        text[draw.randrange(40)] = "nastyword"
    copied = " ".join([*texts[0], "zorblax", "quendar", "mivelto"])
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)] + [(i, copied) for i in range(400, 440)]
    rows += [(i, " ".join([*draw.choices(words, k=40), "zorblax", "quendar"])) for i in range(500, 510)]
    labels = [(i, int(i < 60 or i >= 400)) for i in range(440)]
    found = toxic_passages(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, label int"))
    assert all((r.score >= 0.7) == (r.doc_id < 60 or 400 <= r.doc_id < 440) for r in found.collect())


def test_languages_of_unseen_texts(spark):
    draw = random.Random(2)
    kinds = {"aa": "ba be bi bo bu".split(), "zz": "kra tri sko plu zde".split()}
    texts = [(i, " ".join("".join(draw.choices(kinds[k], k=2)) for _ in range(20)), k, "") for i, k in enumerate(["aa", "zz"] * 40)]
    docs = spark.createDataFrame([*texts, (900, None, "aa", ""), (901, "12 !", None, ""), (902, "—", None, "")], SCHEMA)
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, docs.filter("doc_id < 40")).collect()}
    assert all(found[i] == k for i, _, k, _ in texts)
    assert found[900] == found[901] == found[902] == "und"


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, label int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(docs).count() == remove_repeated_lines(docs).count() == remove_repeated_passages(docs).count() == 0
    assert pack(token_pieces(docs)).count() == find_leaks(docs, items).count() == 0
    assert toxic_passages(docs, labels).count() == score_quality(docs, labels).count() == identify_languages(docs, docs).count() == 0
    assert close_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
