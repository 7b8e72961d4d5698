"""Corpus operations against brute force, on rows made up for the tests."""

import hashlib
import os
import random
import re
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from corpus_pipeline import keep_languages
from tripforge.llm.exact_dedup import exact_duplicates
from tripforge.llm.golomb import decode_sorted, encode_sorted
from tripforge.llm.language_id import fit_language_model, identify_language
from tripforge.llm.license_rules import signature_rules
from tripforge.llm.licenses import scan_licenses
from tripforge.llm.mixing import mix_sources
from tripforge.llm.page_text import extract_text, main_text, nest_classes, page_tokens
from tripforge.llm.sentencepieces import Encoder, PieceModel, decode, decoded_parts, encoded_parts
from tripforge.llm.sharding import shard_documents
from tripforge.llm.shingle_join import _count_shared, _sketch, _sum_up, join_documents
from tripforge.llm.vector_dedup import _recall, link_vectors
from tripforge.llm.web_archive import archive_pages
from tripforge.llm.workspace import BATCH_BYTES, Workspace

MADE_UP = random.Random(3)


def words(count, kinds=5000):
    return " ".join(f"w{MADE_UP.randrange(kinds)}" for _ in range(count))


@pytest.mark.parametrize("count", [0, 1, 2, 1000])
def test_golomb_codes_round_trip(count):
    values = np.unique(np.random.default_rng(1).integers(0, 2**48, count).astype(np.uint64))
    assert (decode_sorted(encode_sorted(values)) == values).all()


def test_exact_duplicates_keep_the_largest_id(docs):
    rows = [(1, "a", None, None), (2, "a", None, None), (3, None, None, None), (4, "", None, None), (5, "A", None, None)]
    found = {r.doc_id: r for r in exact_duplicates(docs(rows)).collect()}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in found.items()} == {
        1: (2, 2, False), 2: (2, 2, True), 3: (4, 2, False), 4: (4, 2, True), 5: (5, 1, True)}
    assert found[3].text_sha256 == hashlib.sha256(b"").hexdigest()
    assert exact_duplicates(docs([])).count() == 0


def test_join_finds_classes_of_near_copies(docs):
    base = words(200).split()
    near = [*base[:100], "changed", *base[101:]]
    other = [*base[:100], *words(100).split()]
    rows = [(i, text, None, None) for i, text in enumerate(
        [" ".join(other), " ".join(base), " ".join(near), " ".join(base).upper(), "one two", "One  two", "", None])]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in join_documents(docs(rows)).collect()}
    assert [found[i][1] for i in range(8)] == [0, 1, 1, 1, 4, 4, 6, 7]
    assert [found[i][0] for i in (4, 6, 7)] == [1, 0, 0]
    assert join_documents(docs([])).count() == 0


def test_mix_comes_near_its_targets(docs):
    rows = [(i, words(MADE_UP.randrange(1, 40)), None, (None, "a", "b", "c")[i % 4]) for i in range(2000)]
    found = mix_sources(docs([*rows, (9999, None, None, "a")])).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max("source_size").alias("size")).collect()
    total = sum(r["size"] for r in found)
    assert sum(r.target for r in found) == pytest.approx(1.5 * total)
    assert all(abs(r.taken - r.target) < 0.03 * r.target and r.target <= 2 * r["size"] for r in found)
    assert mix_sources(docs([])).count() == 0


def test_shards_fit_their_limit(docs):
    rows = [(i, "x" * MADE_UP.randrange(100), None, None) for i in range(500)] + [(900, "y" * 5000, None, None)] + \
        [(901, "z" * 90, None, None)] * 30 + [(None, None, None, None)]
    found = shard_documents(docs(rows), max_bytes=1000).collect()
    sizes = {}
    for row in found:
        sizes[row.shard] = sizes.get(row.shard, 0) + row.n_bytes
    assert len(found) == len(rows) and sorted(sizes.values())[-1] == 5000 and sorted(sizes.values())[-2] <= 1000
    assert all(sizes[row.shard] == row.shard_bytes for row in found)


def test_licence_scan_places_phrases_and_suppresses_contained_labels(docs):
    rows = [(1, "See: MIT-License, then (cc) BY. GNU Lesser General Public License v2.1", None, None), (2, None, None, None)]
    one, none = scan_licenses(docs(rows)).orderBy("doc_id").collect()
    assert [(p.label, p.start) for p in sorted(one.phrases, key=lambda p: p.start)] == [("mit", 1), ("cc-by", 4)]
    assert "lgpl-2.1" in {d.label for d in one.detections} and "lgpl" not in {d.label for d in one.detections}
    assert (one.n_words, none.n_words, none.phrases) == (13, 0, [])


def matched_texts(parsed):
    """All texts that a parsed pattern of literals, choices and optional parts matches."""
    texts = [""]
    for kind, value in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            parts = [chr(value)]
        elif kind == "IN":
            parts = [chr(code) for _, code in value]
        elif kind == "BRANCH":
            parts = [text for branch in value[1] for text in matched_texts(branch)]
        elif kind == "SUBPATTERN":
            parts = matched_texts(value[-1])
        else:
            assert kind == "MAX_REPEAT" and value[:2] == (0, 1)
            parts = ["", *matched_texts(value[2])]
        texts = [text + part for text in texts for part in parts]
    return texts


def test_licence_keywords_stand_in_all_texts_of_their_rules():
    missing = {(rule.keyword, text) for rule in signature_rules() for text in matched_texts(re._parser.parse(rule.pattern))
               if f" {rule.keyword} " not in f" {text} "}
    assert not missing


def test_licences_are_found_by_their_other_names(docs):
    names = ["GNU Library General Public License", "Expat license", "X11 license"]
    found = scan_licenses(docs([(i, f"under the {name}", None, None) for i, name in enumerate(names)])).collect()
    assert {r.doc_id: [one.label for one in r.detections] for r in found} == {0: ["lgpl"], 1: ["mit"], 2: ["mit"]}


def test_languages_of_held_out_texts(docs):
    kinds = {"aa": "abcde", "bb": "defgh"}
    text = lambda letters: " ".join("".join(MADE_UP.choices(letters, k=5)) for _ in range(20))
    model = fit_language_model(docs([(i, text(kinds[k]), k, None) for i in range(60) for k in kinds]))
    rows = [(i, text(kinds[k]), k, None) for i in range(20) for k in kinds] + [(99, "12 !", "und", None), (98, None, "und", None)]
    found = docs(rows).select("lang", identify_language(F.col("text"), model).alias("found")).collect()
    assert all(r.lang == r.found.lang and 0 <= r.found.score <= 1 for r in found)


def test_copies_do_not_crowd_out_other_texts_of_a_language(docs):
    kinds = {"aa": "abcde", "bb": "defgh"}
    text = lambda letters: " ".join("".join(MADE_UP.choices(letters, k=5)) for _ in range(20))
    rows = [(i, text(kinds[k]), k, None) for i in range(60) for k in kinds]
    first = min((row[1] for row in rows if row[2] == "aa"), key=len)
    for copied in (first, "dddd"):
        model = fit_language_model(docs(rows + [(1000 + i, copied, "aa", None) for i in range(1500)]), sample_rows=80)
        asked = docs([(i, text(kinds[k]), k, None) for i in range(20) for k in kinds])
        found = asked.select("lang", identify_language(F.col("text"), model)["lang"].alias("found"))
        assert found.where("lang <> found").count() == 0


def test_a_tiny_source_gets_its_share(docs):
    rows = [(i, words(100), None, "large") for i in range(1000)] + [(5000 + i, words(20), None, "small") for i in range(3)]
    found = mix_sources(docs(rows)).where("source = 'small'").agg(F.sum("taken"), F.max("target")).first()
    assert found[1] == 120 and abs(found[0] - 120) <= 20


def test_scores_and_language_names_are_no_licences(docs):
    plain = ["The match ended EPL 1-0 last night.", "It runs on PHP 3.0 and later.", "licensed under the EPL 1.0", "GPL 3.0"]
    found = scan_licenses(docs([(i, text, None, None) for i, text in enumerate(plain)])).collect()
    labels = {r.doc_id: {one.label for one in r.detections} for r in found}
    assert not labels[0] and not labels[1] and "epl-1.0" in labels[2] and "gpl-3" in labels[3]


def test_join_equals_comparing_all_pairs(docs):
    texts = [words(MADE_UP.randrange(5, 60), 30) for _ in range(25)]
    for text in texts[:25]:
        for _ in range(4):
            changed = text.split()
            for _ in range(MADE_UP.randrange(3)):
                changed[MADE_UP.randrange(len(changed))] = "new"
            texts.append(" ".join(changed))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))} for t in texts]
    classes = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and classes[a] != classes[b]:
                low, high = sorted((classes[a], classes[b]))
                classes = [low if one == high else one for one in classes]
    found = join_documents(docs([(i, text, None, None) for i, text in enumerate(texts)])).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(classes))


def test_shared_shingles_count_the_same_before_and_at_their_owner():
    """Documents with common passages, in one task's hands or in several."""
    common = " ".join(f"common{i}" for i in range(60))
    texts = [f"{common} {' '.join(f'own{i}x{j}' for j in range(i % 7 * 10))}" for i in range(40)] + ["", "a b", "a b", None]

    def counts(batches):
        sketches = []
        for at, batch in enumerate(batches):
            columns = [pa.array(range(len(batch))), pa.array(range(len(batch))), pa.array(batch, pa.string())]
            with mock.patch.object(TaskContext, "get", return_value=mock.Mock(partitionId=lambda at=at: at)):
                sketches += _sketch(1)(iter([pa.record_batch(columns, ["doc_id", "text_key", "text"])]))
        sketches = pa.Table.from_batches(sketches)
        owned = sketches.filter(pc.is_valid(sketches["owner"])).to_batches()
        counted = sketches.filter(pc.is_valid(sketches["home"])).select(["home", "counted", "in_slice", "in_all"])
        sums = [*_count_shared(1)(iter(owned)), *counted.rename_columns(["home", "row", "in_slice", "in_all"]).to_batches()]
        (found,) = _sum_up("in_slice", "in_all")(iter(sums))
        return sorted(zip(found["in_slice"].to_pylist(), found["in_all"].to_pylist(), strict=True))

    one_by_one = counts([[text] for text in texts])
    assert len(one_by_one) == 42 and counts([texts]) == one_by_one == counts([texts[::2], texts[1::2]])


def test_documents_stay_when_no_language_is_known(spark, docs):
    rows = [(1, "some words", None, None), (2, "слова", None, None), (3, "12 + 3", None, None), (4, None, None, None)]
    assert {r.doc_id for r in keep_languages(spark, docs(rows), "").collect()} == {1, 2}


def test_page_text_and_archives(spark):
    page = '<nav>Menu</nav><{0}><h1>T &amp; U</h1><p>One<b>two</b>\n three<div class="comments">no</div></{0}><footer>f</footer>'
    rows = [(1, "http://h/1", page.format("article")), (2, "http://h/2", page.format("div")), (3, None, None),
            (4, "http://h/4", page.format("article"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {
        1: "T & U Onetwo three", 2: "T & U Onetwo three", 3: "", 4: "T & U Onetwo three"}
    kept = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in archive_pages(pages).collect()}
    size = len(rows[0][2].encode())
    assert kept == {1: (size, "response", None), 2: (len(rows[1][2]), "response", None), 3: (0, "response", None),
                    4: (size, "revisit", 1)}


STORY = "<p>A long story about a river and its bridges.</p>"


@pytest.mark.parametrize("html", [
    f"<body><form action=x><nav>Home</nav><div>{STORY}</div></form></body>",
    f"<body class=has-sidebar><div>{STORY}</div><div class=sidebar>More</div></body>",
    f"<div class='page right-sidebar'><article>{STORY}</article><aside>More</aside></div><footer>Imprint</footer>",
    f"<div>{STORY}</div><aside><article>Teaser</article></aside>",
    f"<nav>Home</nav><main><div class='content has-banner'>{STORY}</div></main>",
    f"<main> \n </main><div>{STORY}</div>",
    f"<article class=share>{STORY}</article><footer>Imprint</footer>",
    f"<article><form action=x>{STORY}<select><option>One</select></form></article>",
    f"<div>{STORY}</div><article class=comment>I was there too, and it was a fine day for all of us.</article>",
])
def test_page_text_survives_marks_of_its_wrappers(html):
    assert main_text(html, None) == "A long story about a river and its bridges."


def test_copies_of_a_page_are_no_template(spark):
    html = f"<body><div>{STORY}</div><div>Its end.</div></body>"
    rows = [(i, f"http://made.up/story?from={i}", html) for i in range(4)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in found] == ["A long story about a river and its bridges. Its end."] * 4


def _layout(i):
    """A made-up page of a host that marks neither its menu nor its story."""
    items = "".join(f"<p>Part {part} of story {i} tells of river {i * part}.</p>" for part in range(1, 3 + i % 3))
    offer = "<div class=x3>Offer of the week</div>" if i % 4 else ""
    return (f"<body><div class=x1><a href=/>Home</a> <a href=/{i}>Next story {i}</a></div>{offer}"
            f"<div class='x2 post-{4000 + i}'><h1>Story {i}</h1>{items}</div><div class=x4>Printed in Utopia</div></body>")


def _story(i):
    return " ".join([f"Story {i}", *(f"Part {part} of story {i} tells of river {i * part}." for part in range(1, 3 + i % 3))])


def test_templates_find_stories_without_marks(spark):
    rows = [(i, f"http://made.up/{i}", _layout(i)) for i in range(9)]
    rows += [(20, "http://made.up/20", ""), (21, "http://made.up/21", None), (22, None, None), (22, None, _layout(1)),
             (23, "http://made.up/23", "<p>Another layout.</p><div class=x4>Printed in Utopia</div>")]
    pages = spark.createDataFrame([(*row, "own", 1) for row in rows],
                                  "page_id long, url string, html string, host string, template int")
    found = extract_text(pages).collect()
    assert sorted((r.page_id, r.text) for r in found if r.page_id < 22) == [
        *((i, _story(i)) for i in range(9)), (20, ""), (21, "")]
    assert len(found) == len(rows) and {r.text for r in found if r.page_id == 23} >= {"Another layout. Printed in Utopia"}
    assert extract_text(pages.limit(0)).collect() == []


def test_classes_equal_those_of_whole_vectors():
    """Fingerprints of tokens agree with their counts on every page, compared one by one."""
    counted = [page_tokens(_layout(i)) for i in range(9)]
    tokens = []
    for token in sorted(set().union(*counted)):
        values = [one.get(token, (0, 0, 0)) for one in counted]
        tokens.append({"token": token, "vector": str([count for count, _, _ in values]),
                       "pages": sum(count > 0 for count, _, _ in values),
                       **{name: sum(one[at] for one in values) for at, name in enumerate(("times", "free", "linked"))}})
    template = nest_classes([one for one in tokens if 2 * one["pages"] > 9])
    assert template["story"] == "/body/div.x2 post-0"
    assert template["closed"] == ["/body/div.x1"]
    assert [one.rpartition("/")[0] for one in template["fixed"]] == ["/body/div.x3", "/body/div.x4"]
    assert [main_text(_layout(i), template) for i in range(9)] == [_story(i) for i in range(9)]


def test_very_deep_and_very_long_pages_keep_their_text():
    words = " ".join(["word"] * 200_000)
    assert main_text("<div><b>" * 3_000 + words, None) == words


def test_vectors_link_as_in_brute_force(spark):
    made = np.random.default_rng(5).normal(size=(40, 16))
    made = np.concatenate([made, made[:12] + 0.05 * np.random.default_rng(6).normal(size=(12, 16)), made[:3]])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(made)] + [(90, None), (91, [0.0] * 16), (92, [float("nan")] * 16)]
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert [found[i].n_links for i in range(len(made))] == links.tolist()
    assert all(found[i].kept and not found[i].n_links for i in (90, 91, 92))


def test_full_neighbour_lists_do_not_part_a_component(spark):
    noise = np.random.default_rng(7).normal(size=(40, 64))
    made = 0.01 * noise
    made[:, 0] += 1
    made[20:, 1] += 0.38
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    cosine = unit @ unit.T
    assert cosine[:20, :20].min() > cosine[:20, 20:].max() and cosine.min() > 0.9
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(made)]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(39, 0)}


def test_a_large_group_does_not_hide_missed_pairs(spark):
    made = np.random.default_rng(8).normal(size=(11, 64))
    made = np.concatenate([np.repeat(made[:1], 60, axis=0), np.repeat(made[1:], 2, axis=0)])
    rows = [(i, 0 if i < 60 else i, bytearray(v.tobytes())) for i, v in enumerate(made)]
    placed = spark.createDataFrame(rows, "id long, component long, vector binary")
    assert _recall(placed, 0.9, audited=500, large=8) == (0.0, 1.0)


def test_piece_ids_equal_the_librarys():
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["", "a  b", "   x ", " " * 40, "Ünï 日本 😀\n\tend", "The internationalization of words.", "a" * 50]
    texts += ["".join(MADE_UP.choices("etaoin shrdlu,.0\nABC", k=80)) for _ in range(200)]
    model = PieceModel.load(path)
    ids = Encoder(model).encode(texts).to_pylist()
    assert ids == sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    assert [decode(model, np.array(one, int)) for one in ids] == texts


def test_long_batches_are_encoded_and_decoded_in_parts():
    letters = "abcdefgh "
    model = PieceModel([("<unk>", 0.0, 2), *((one.replace(" ", "▁"), -1.0, 1) for one in letters)], False)
    texts = ["", None, *("".join(MADE_UP.choices(letters, k=300_000)) for _ in range(12)), "a"]
    ids = list(encoded_parts(iter([pa.array(texts), pa.array([], pa.string())]), model))
    assert len(ids) > 3 and max(len(part.values) for part in ids) < 1_100_000
    found = list(decoded_parts(iter([pa.concat_arrays(ids)]), model))
    assert len(found) > 3 and [one for part in found for one in part.to_pylist()] == texts


def test_stored_steps_send_long_texts_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["rows", "bytes"])

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    before = spark.conf.get(BATCH_BYTES, None)
    found = Workspace(spark, "batches").save(texts.mapInArrow(sizes, "rows long, bytes long"), "sizes").collect()
    assert sum(r.rows for r in found) == 3000 and max(r.bytes for r in found) < 8_000_000
    assert spark.conf.get(BATCH_BYTES, None) == before
