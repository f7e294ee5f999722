"""Corpus operators against brute force, round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import gzip
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from salescast.llm import archives, chat, decontamination, embeddings, language, mixing, secrets, simhash, token_counts, toxicity
from salescast.llm.components import connected_components

DOCS = "doc_id long, text string"
#: Null and empty texts, a repeated row, a row without an id, and no letters at all.
ODD = [(1, None), (2, ""), (3, "same words here again"), (3, "same words here again"), (None, "no id at all"), (4, "12 %% 34")]


def sentences(words: str, n: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return [" ".join(pick.choices(words.split(), k=pick.randint(8, 60))) for _ in range(n)]


ENGLISH = "the quick brown fox jumps over lazy dogs while children watch their mother working in this old garden"
GERMAN = "der schnelle braune fuchs springt über faule hunde während kinder ihre mutter bei der arbeit im garten sehen"


def test_components_follow_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_fuzzy_keys_meet_within_two_bits():
    values = np.random.default_rng(1).integers(-(1 << 63), (1 << 63) - 1, 300, np.int64)
    keys = [set(x) for x in simhash.fuzzy_keys(values).tolist()]
    for a, b in list(combinations(range(64), 2))[::7]:
        flipped = values ^ np.uint64((1 << a) | (1 << b)).view(np.int64)
        assert all(k & set(x) for k, x in zip(keys, simhash.fuzzy_keys(flipped).tolist(), strict=True))


def test_near_duplicates_match_brute_force(spark):
    texts = sentences(ENGLISH, 60, 2)
    rows = ODD + [(10 + i, x) for i, x in enumerate(texts + [x + " end" for x in texts] + texts[:5])]
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()

    def plain(text):
        words = (text or "").lower().split()
        parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes) > 0)

    prints = {(i, plain(x)) for i, x in rows}
    assert {(r.doc_id, r.f % (1 << 64)) for r in found} == prints
    root = {f: f for _, f in prints}
    for _ in root:
        for a, b in combinations(list(root), 2):
            if (a ^ b).bit_count() <= 2:
                root[a] = root[b] = min(root[a], root[b])
    smallest = {r: min((i for i, f in prints if root[f] == r and i is not None), default=None) for r in root.values()}
    assert all(r.component_id == smallest[root[r.f % (1 << 64)]] for r in found)
    kept = simhash.keep_one_per_group(spark.createDataFrame([(*r, 1, 2) for r in rows], DOCS + ", k1 int, K2 int"))
    assert kept.columns == ["doc_id", "text", "k1", "K2"]
    assert kept.count() == len(smallest)


def test_crowded_fingerprints_still_link(spark):
    """More fingerprints under one key than are compared pairwise."""
    near = [0] + [1 << b for b in range(22, 64)] + [1 << a | 1 << b for a, b in combinations(range(43, 64), 2)]
    signed = np.array(near, np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in signed], "f long"))
    assert {r.node for r in connected_components(links).collect()} == set(signed)
    assert connected_components(links).select("root").distinct().count() == 1


def test_token_counts_match_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER)
    library = tokenizers.Tokenizer.from_file(path)
    texts = ["", "it's  I'LL\n\n we'll", "a<|endoftext|> b", "x" * 3000, "ñandú   \x1c漢字!? ٣४", *sentences(GERMAN, 20, 3)]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(texts)] + [(99, None)], DOCS)
    found = {r.doc_id: r.n for r in token_counts.with_token_count(rows, "n", path).collect()}
    assert found == {i: len(library.encode(x, add_special_tokens=False).ids) for i, x in enumerate(texts)} | {99: 0}


def test_benchmark_spans_match_brute_force(spark):
    texts = sentences("a b c d e", 60, 4)
    items = [(1, texts[0]), (2, texts[1]), (3, "b c d"), (4, ""), (5, None)]
    docs = spark.createDataFrame(ODD + [(10 + i, x) for i, x in enumerate(texts)], DOCS)
    found = decontamination.with_overlap(docs, spark.createDataFrame(items, "item_id int, text string"), "o", 5).collect()
    windows = {}
    for name, text in items:
        words = re.findall(r"\w+", text or "")
        size = min(5, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(name))
    for row in found:
        words = re.findall(r"\w+", row.text or "")
        hit, names = set(), set()
        for i in range(len(words)):
            for size in (3, 5):
                if owners := windows.get(tuple(words[i : i + size])) if i + size <= len(words) else None:
                    hit |= set(range(i, i + size))
                    names |= owners
        assert row.o.items == sorted(names)
        assert {i for a, b in zip(row.o.starts, row.o.ends, strict=True) for i in range(a, b)} == hit


def test_benchmark_text_is_cut_out(spark):
    item = "one two three four five six seven eight nine ten eleven"
    around = "Clean words stand before the passage here, quite a few: " * 3
    docs = spark.createDataFrame([(1, f"{around}{item.upper()}. After."), (2, around), (3, item), (4, None)], DOCS)
    kept = decontamination.remove_benchmark_text(docs, spark.createDataFrame([(1, item)], "item_id int, text string"))
    assert {r.doc_id: r.text for r in kept.collect()} == {1: f"{around}. After.", 2: around, 4: None}


def test_secrets_and_their_scopes(spark):
    # All credentials here are made up for the test.
    token = "aB3dE5fG7hJ9kL1mN3pQ5rS7"
    linked = f"see https://db.example.org/x user=admin {token}"
    rows = [(1, linked), (2, f"only {token} here"), (3, "password: abc token=abcdef"), (4, "AKIA" + "A" * 16 + " " + "0f" * 12), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, DOCS)
    spans = {(secrets.KINDS[r.kind], r.start, r.end) for r in secrets.secret_spans(docs).collect()}
    start = linked.index(token)
    assert spans == {("credential", start, start + len(token)), ("assign", 14, 26), ("access", 0, 20), ("hex", 21, 45)}
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert clean[1] == linked.replace(token, "<secret>")
    assert clean[2] == rows[1][1] and clean[3] == "password: abc <secret>" and clean[4] == "<secret> <secret>" and clean[5] is None and clean[6] == ""


def test_windows_hold_every_turn_once_within_budget(spark):
    # Made-up turns, some with control strings of chat templates.
    pick = random.Random(5)
    turns = [(1, 0, "system", "be kind <|end|>")]
    turns += [(1, i, ("user", "assistant")[i % 2], " ".join(["w\\<s>[INST]"[: pick.randint(1, 11)]] * pick.randint(0, 20))) for i in range(1, 300)]
    turns += [(None, None, None, None), (2, 0, "assistant", "alone " * 500)]
    conversations = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    read = chat.read_windows(chat.training_windows(conversations, 400)).orderBy("window").collect()
    first = [r for r in read if r.conv_id == 1]
    assert [(t.role, t.text) for r in first for t in r.turns] == [(r, x) for c, _, r, x in turns if c == 1]
    assert "".join(x for r in first for x in r.learned) == "".join(x for c, _, r, x in turns if c == 1 and r == "assistant")
    assert all("be kind" in r.formatted for r in first) and any(r.n_repeated > 1 for r in first)
    marks = re.compile(r"<\|(?:turn|end)\|>|<\|text\|>")
    assert max(len(re.findall(r"[^\W_]+|[^\w\s]", marks.sub("", r.formatted.replace("\\", "")))) for r in first) <= 400 + 40


def test_long_answers_follow_their_questions(spark):
    """Made-up turns: a conversation within the budget stays whole, and a long answer's window starts with its question."""
    short = [(1, 0, "user", "why " * 16), (1, 1, "assistant", "so " * 1_096)]
    long = [(2, 0, "user", "first " * 900), (2, 1, "user", "why " * 16), (2, 2, "assistant", "so " * 1_096), (2, 3, "user", "thanks")]
    edge = [(3, 0, "user", "first " * 1_000), (3, 1, "user", "why " * 30), (3, 2, "assistant", "so " * 1_500)]
    turns = spark.createDataFrame(short + long + edge, "conv_id long, turn long, role string, text string")
    windows = chat.training_windows(turns).collect()
    assert len([w for w in windows if w.conv_id == 1]) == 1
    answers = [w for w in windows if "so so" in w.formatted]
    assert sorted(w.conv_id for w in answers) == [1, 2, 3] and all("why why" in w.formatted for w in answers)
    assert all(len(re.findall(r"\b(?:first|why|so|thanks)\b", w.formatted)) <= 2_048 for w in windows)


def test_similar_vectors_match_brute_force(spark):
    random_ = np.random.default_rng(6)
    base = random_.standard_normal((40, 16))
    vectors = np.concatenate([base, base + 0.1 * random_.standard_normal(base.shape), base[:9], 3 * base[:5]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 40 % 3) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [1.0, None], 1), (905, [], 1)]
    found = {r.vec_id: r for r in embeddings.similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    assert [found[i].n_links for i in range(len(rows))] == (linked.sum(1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(900, 906))


def test_languages_are_told_apart(spark):
    texts = [(x, lang) for lang, words in (("en", ENGLISH), ("de", GERMAN)) for x in sentences(words, 80, len(lang + words))]
    models = language.train(spark.createDataFrame([*texts, ("x y", None), (None, "en")], "text string, lang string"))
    new = [(i, x) for i, x in enumerate(sentences(ENGLISH, 20, 7) + sentences(GERMAN, 20, 8))]
    docs = spark.createDataFrame([*new, (90, None), (91, "12 %%"), (92, "привет мир как дела сегодня")], DOCS)
    found = {r.doc_id: r.language for r in language.identify(docs, models).collect()}
    assert [found[i].lang for i in range(40)] == ["en"] * 20 + ["de"] * 20 and all(found[i].accepted for i in range(40))
    assert found[90].lang == found[91].lang == "und" and not any(found[i].accepted for i in (90, 91, 92))


def test_language_counts_are_whole_however_little_is_held(spark):
    """Words with contexts that workers don't hold are scored by a join, to the same result."""
    texts = [(x, lang) for lang, words in (("en", ENGLISH), ("de", GERMAN)) for x in sentences(words, 30, len(lang + words))]
    models = language.train(spark.createDataFrame(texts, "text string, lang string"), held=40)
    grams = {(lang, ("\1\1\1" + w + "\2")[i : i + 4]) for x, lang in texts for w in x.split() for i in range(len(w) + 1)}
    stored = models.contexts.where("length(context) = 3").collect()
    assert {(r.lang, r.context + chr(c)) for r in stored for c in r.next} == grams
    docs = spark.createDataFrame([*ODD, *enumerate(sentences(GERMAN + " zebra", 20, 5), 10)], DOCS)
    few, all_held = (
        sorted(language.identify(docs, models, "r", n).select("doc_id", "text", "r.*").collect(), key=str) for n in (40, 10_000)
    )
    assert [r[:3] + r[4:5] for r in few] == [r[:3] + r[4:5] for r in all_held]
    assert [r.cross_entropy for r in few] == pytest.approx([r.cross_entropy for r in all_held])


def test_stray_letters_do_not_raise_the_rejection_limit(spark):
    texts = [(x, "en") for x in sentences(ENGLISH, 80, 3)]
    # Made up for the test: single foreign letters, as they turn up in a large corpus.
    stray = [(f"the old {chr(0x4E00 + i)} garden", "en") for i in range(400)]
    plain, mixed = (language.train(spark.createDataFrame(rows, "text string, lang string")) for rows in (texts, texts * 20 + stray))
    assert mixed.random[0] < plain.random[0] + 0.3


def test_every_language_has_its_own_limits(spark):
    """A large group of copies in one language leaves the others' usual cross-entropy as it is."""
    texts = [(x, "de") for x in sentences(GERMAN, 5, 3)] + [(sentences(ENGLISH, 1, 4)[0], "en")] * 6_000
    models = language.train(spark.createDataFrame(texts, "text string, lang string"))
    assert models.languages == ["de", "en"] and (models.usual[:, 0] > 0).all()


def test_limits_come_from_texts_that_were_not_counted(spark):
    """Made-up names make every text partly new; the usual cross-entropy is that of new texts, not of counted ones."""

    def named(n, seed):
        pick = random.Random(seed)
        return [f"{x} {''.join(pick.choices('aeioubcdfghklmnprst', k=40))}" for x in sentences(ENGLISH, n, seed)]

    models = language.train(spark.createDataFrame([(x, "en") for x in named(600, 1)], "text string, lang string"))
    new = language.identify(spark.createDataFrame(list(enumerate(named(300, 2))), DOCS), models, "r").select("r.*").collect()
    assert models.usual[0, 0] == pytest.approx(np.median([r.cross_entropy for r in new]), rel=0.05)
    assert all(r.accepted for r in new)


def test_toxic_texts_are_found(spark):
    # "zorgish" and "blarf" stand for insults.
    clean, insults = sentences(ENGLISH, 120, 9), ("zorgish", "blarfing", "blarfed")
    toxic = [f"{a} {random.Random(i).choice(insults)} {insults[i % 3]} {b}" for i, (a, b) in enumerate(zip(clean[:60], clean[60:], strict=True))]
    rows = [(x, 0) for x in clean] + [(x, 1) for x in toxic[:40]]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    docs = [(i, x) for i, x in enumerate([*toxic[40:], *sentences(ENGLISH, 20, 10), None, ""])]
    score = {r.doc_id: r.t.score for r in toxicity.with_toxicity(spark.createDataFrame(docs, DOCS), model, "t").collect()}
    assert [score[i] >= 0.5 for i in range(42)] == [True] * 20 + [False] * 22


def test_passages_of_words_seen_before_are_found():
    """A dense passage counts though each of its words occurred earlier; a word said over and over counts once."""
    bad = ["vile", "nasty", "rotten", "filthy"]
    model = toxicity.ToxicityModel(toxicity.WordScores(dict.fromkeys(bad, 2.0)))
    text = " ".join(" ".join([w] + ["calm"] * 40) for w in bad) + " " + " ".join(bad)
    segments, _ = model.segments(text)
    assert max(segments) == (4 * (2.0 - toxicity.WORD_COST), 164, 167)
    assert len(model.segments("vile " * 20)[0]) == 1


def test_segments_match_recursive_definition():
    def plain(scores, at=0):
        best = max(((sum(scores[i:j]), i - j, -i, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, _, _, i, j = best
        return plain(scores[:i], at) + [(best[0], at + i, at + j - 1)] + plain(scores[j:], at + j)

    for seed in range(40):
        scores = random.Random(seed).choices([-1, 2.125, 0.75, 3.5, -1, -1], k=14)
        at = [i for i, s in enumerate(scores) if s > 0]
        found = toxicity.maximal_segments(at, [scores[i] for i in at], 1)
        assert sum(s for s, _, _ in found) == pytest.approx(sum(s for s, _, _ in plain(scores)))


def test_rates_meet_the_targets(spark):
    rows = [(i, i, i, 1, 10 + i % 7, (i % 5) / 5, 1 - (i % 5) / 5) for i in range(300)]
    shares = spark.createDataFrame(rows, "k1 long, k2 int, doc_id long, n_rows long, tokens long, a double, b double")
    rated = shares.withColumn("rate", mixing.fit_rates(shares, {"a": 3, "b": 1})).collect()
    total = sum(r.tokens for r in rated)
    assert sum(r.rate * r.tokens * r.a for r in rated) == pytest.approx(0.75 * total, rel=1e-3)
    assert min(r.rate for r in rated) >= 0


def test_archives_round_trip(spark, tmp_path):
    # Made-up captures in both versions; one body is not valid UTF-8 and holds a record's start.
    bodies = [b"", b"same", b"\xff\x00WARC/1.1\r\n\r\n\r\n", b"same"]

    def arc(version: int, first: int) -> bytes:
        extra = b"200 - - 0 f " if version == 2 else b""
        about = b"%d 0 x\nfields\n" % version
        out = b"filedesc://f 0.0.0.0 20010203 text/plain %d\n%s\n" % (len(about), about)
        for i, body in enumerate(bodies):
            block = b"HTTP/1.0 200 OK\r\n\r\n" + body
            out += b"http://e.org/%d 1.2.3.4 200102030405%02d text/html %s%d\n%s\n" % (first + i, first + i, extra, len(block), block)
        return out

    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.arc").write_bytes(arc(1, 0))
    (tmp_path / "in/b.arc.gz").write_bytes(gzip.compress(arc(2, 10)))
    archives.convert_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    found = {r.uri.rsplit("/", 1)[1]: r for r in archives.archive_contents(spark, str(tmp_path / "out")).collect()}
    assert {k: r.payload_bytes for k, r in found.items()} == {str(i + j): len(bodies[i]) for i in range(4) for j in (0, 10)}
    assert all(found[str(i + j)].digest == archives.payload_digest(bodies[i]) for i in range(4) for j in (0, 10))
    assert {k for k, r in found.items() if r.type == "response"} == {"10", "12", "13"}
    assert found["1"].refers_to == found["13"].record_id and found["13"].date == "2001-02-03T04:05:13Z"
    members = []
    for path in (tmp_path / "out").glob("part-*"):
        rest = path.read_bytes()
        while rest:
            reader = zlib.decompressobj(31)
            members.append(reader.decompress(rest))
            rest = reader.unused_data
    assert len(members) == 8 and all(m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members)


def test_long_and_no_captures_are_archived(spark, tmp_path):
    """A made-up capture of over 16 MB, whose length needs all four bytes, between two short ones; and an empty folder."""
    bodies = [b"a", b"0123456789abcdef" * (1 << 20) + b"end", b"b"]
    about = b"1 0 x\nfields\n"
    out = b"filedesc://f 0.0.0.0 20010203 text/plain %d\n%s\n" % (len(about), about)
    for i, body in enumerate(bodies):
        out += b"http://e.org/%d 1.2.3.4 20010203040506 text/plain %d\n%s\n" % (i, len(body), body)
    for name in ("in", "none"):
        (tmp_path / name).mkdir()
    (tmp_path / "in/a.arc").write_bytes(out)
    archives.convert_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    found = archives.archive_contents(spark, str(tmp_path / "out")).collect()
    assert sorted((r.uri[-1], r.payload_bytes, r.type) for r in found) == [(str(i), len(b), "resource") for i, b in enumerate(bodies)]
    archives.convert_archives(spark, str(tmp_path / "none"), str(tmp_path / "still_none"))
    assert archives.archive_contents(spark, str(tmp_path / "still_none")).count() == 0


def test_pipeline_takes_odd_and_empty_tables(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, odd).columns == docs.columns
        assert stage(spark, docs.limit(0), odd).count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(0), odd).count() == 0


def test_languages_of_signs_and_without_labels(spark):
    labelled = spark.createDataFrame([(x, "en") for x in sentences(ENGLISH, 30, 1)] + [(x, "de") for x in sentences(GERMAN, 30, 2)], "text string, lang string")
    docs = spark.createDataFrame([(1, "½ ② x²"), (2, "½ ²³ ③"), (3, ENGLISH), (4, None)], DOCS)
    found = {r.doc_id: r.r for r in language.identify(docs, language.train(labelled), "r").collect()}
    assert (found[2].lang, found[2].accepted) == ("und", False) and found[3].lang == "en" and found[1].lang != "und"
    for nothing in (labelled.limit(0), labelled.selectExpr("'12' AS text", "lang")):
        assert {tuple(r.r) for r in language.identify(docs, language.train(nothing), "r").collect()} == {("und", 0.0, False, 0.0)}
