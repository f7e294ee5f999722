"""Quality rules, conversation repair and phrase mining against plain versions, on rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from heapq import heappop, heappush

import numpy as np
import pytest

from salescast.llm import chat, collocations, mixing, quality, secrets, toxicity, turn_repair

DOCS = "doc_id long, lang string, text string"
TURNS = "conv_id long, turn long, role string, text string"
FULL_ORDER = re.compile(r"(s?(ua)+)?")
#: Made-up text of two languages; common words first.
WORDS = {
    "en": "the of and to in a is that it was for on are with as they at be this from old house river walked slowly evening".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als alte haus fluss langsam abends".split(),
}


def prose(lang: str, n: int, seed: int) -> str:
    pick = random.Random(seed)
    weights = [1 / (i + 1) for i in range(len(WORDS[lang]))]
    words = pick.choices(WORDS[lang], weights, k=n)
    return ". ".join(" ".join(words[i : i + 9]).capitalize() for i in range(0, n, 9)) + "."


def plain_quality_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
    lines, seen = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)], set()
    copies = sum(x in seen or seen.add(x) is not None for x in lines)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(covered)


def quality_rows():
    texts = [None, "", " \x1c\xa0x\n", "a a a a b a a a", "one two three one two three\none two three\n\none two three", "# <b>|&"]
    good = [(lang, prose(lang, n, n)) for lang in WORDS for n in (60, 200, 400, 700, 701, 702, 703)]
    screaming = [("en", prose("en", 300, 5).upper().replace(" ", "!! "))]
    signs = [("de", prose("de", 300, 6).replace(" ", "$$$ "))]
    lists = [("en", " | ".join(f"word{i}" for i in range(400)))]
    return [(None, x) for x in texts], good, screaming + signs + lists


def test_quality_counts_match_plain_ones_and_odd_text_goes(spark):
    odd, good, bad = quality_rows()
    rows = [(i, lang, text) for i, (lang, text) in enumerate(odd + good + bad + good[:1])]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r for r in quality.with_quality(docs, quality.learn_references(docs), "r").select("doc_id", "r.*").collect()}
    for i, _, text in rows:
        counts = plain_quality_counts(text)
        assert tuple(found[i][x] for x in quality.COUNTS) == counts
        assert found[i].base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (found[i].base_failed and found[i].kept)
    assert not any(found[i].base_failed for i in range(len(odd) + len(good), len(rows)))
    kept = [i for i, r in found.items() if r.kept]
    assert kept == [i for i, _, text in rows if (rows[i][1], text) in good and not found[i].base_failed]


def test_quality_without_references_uses_plain_limits(spark):
    docs = spark.createDataFrame([(1, None, prose("en", 90, 1)), (2, None, "short")], DOCS)
    assert [r.doc_id for r in quality.keep_usual_text(docs.withColumnRenamed("lang", "quality"), quality.learn_references(docs)).collect()] == [1]
    assert quality.with_quality(docs.limit(0), quality.learn_references(docs.limit(0)), "r").count() == 0


def test_distance_is_zero_for_equal_and_one_for_disjoint():
    p, q = np.array([0.5, 0.5, 0.0]), np.array([0.0, 0.0, 1.0])
    assert quality.distance(p, p) == 0 and quality.distance(p, q) == 1
    assert quality.distance(p, q * 0.5 + p * 0.5) == pytest.approx(quality.distance(q * 0.5 + p * 0.5, p))


def plain_repair(turns: str) -> tuple[int, str]:
    """Cheapest edits by trying all of them in order of cost and audit."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, roles = heappop(heap)
        if (i, roles) in done:
            continue
        done.add((i, roles))
        if i == len(turns) // 2 and FULL_ORDER.fullmatch(roles):
            return cost, audit
        if i < len(turns) // 2:
            role, fault = turns[2 * i : 2 * i + 2]
            heappush(heap, (cost + 4, audit + "D", i + 1, roles))
            if fault != "!":
                extra = 3 * (fault == "~")
                heappush(heap, (cost + extra, audit + "K", i + 1, roles + role))
                for other in "ua":
                    heappush(heap, (cost + extra + 3, audit + "R", i + 1, roles + other))
        if len(roles) < len(turns) + 4:
            for other in "ua":
                heappush(heap, (cost + 3, audit + "I", i, roles + other))


def test_repairs_are_the_cheapest():
    pick = random.Random(4)
    for n in range(400):
        turns = "".join(pick.choice("ssuuuaaax ") + pick.choice("  ~!") for _ in range(n % 7))
        assert turn_repair.cheapest_edits(turns) == plain_repair(turns)


def test_long_repairs_settle(monkeypatch):
    pick = random.Random(5)
    turns = "".join(pick.choice("suuaa") + pick.choice("   ~!") for _ in range(700))
    found = turn_repair.cheapest_edits(turns)
    monkeypatch.setattr(turn_repair, "SETTLE", 10_000)
    monkeypatch.setattr(turn_repair, "NO_HOPE", 10_000)
    assert turn_repair.cheapest_edits(turns) == found


def test_conversations_are_put_in_order(spark):
    # Made-up turns: a repeated row, a blank turn, one cut short, null roles, turns and texts, far turn numbers.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 1, "user", "Hello."), (1, 900, "assistant", "Yes, what")]
    rows += [(2, None, "assistant", "Hi."), (2, 3, None, "Who?"), (3, 1, "user", None), (3, 2, "user", " \n"), (4, -300, "user", "A."), (4, 5, "user", "B!")]
    conversations = spark.createDataFrame(rows, TURNS)
    found = defaultdict(list)
    for r in turn_repair.repair_conversations(conversations).orderBy("conv_id", "part").collect():
        found[r.conv_id] += [(t.role, t.text) for t in r.turns]
        found[r.conv_id, "report"] = (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert found[1] == [("system", "Be kind."), ("user", "Hello."), ("assistant", "Yes, what")]
    assert found[1, "report"] == (898, 0, 1, 1, 1, 7, "KKDK")
    assert found[2] == [("user", "Hi."), ("assistant", "Who?")] and found[2, "report"] == (0, 0, 0, 0, 1, 6, "RR")
    assert found[3] == [] and found[3, "report"] == (0, 2, 0, 0, 1, 8, "DD")
    assert found[4] == [("user", "A."), ("assistant", "B!")] and found[4, "report"][0] == 304
    known = spark.createDataFrame([(9,), (3,)], "conv_id long")
    digests = {r.conv_id: r for r in turn_repair.repair_digests(conversations, known).collect()}
    assert digests[9].audit == "" and digests[9].cost == 0 and digests[9].repaired_sha256 == digests[3].repaired_sha256
    assert turn_repair.repair_conversations(conversations.limit(0)).count() == 0


def plain_collocations(rows):
    counts, totals, found = defaultdict(Counter), Counter(), []
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    for _, lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            w = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(w)
            counts[lang or "und"].update([*zip(w, strict=False), *zip(w, w[1:], strict=False), *zip(w, w[1:], w[2:], strict=False)])
    for lang, n in counts.items():
        for words, a in n.items():
            if len(words) == 1 or a < 10 or any(b >= 10 and 2 * b >= a and len(x) > len(words) and words in (x[:2], x[1:]) for x, b in n.items()):
                continue
            cuts = [(1_000_000 * a * a // (n[words[:k]] * n[words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found.append((lang, " ".join(words), a, n[words[:k]], n[words[k:]], totals[lang], score))
    return sorted(found, key=lambda x: (x[0], -x[-1], -x[2], x[1].encode()))


@pytest.mark.parametrize("size", [collocations.TRIE_SIZE, 40])
def test_collocations_match_plain_counts(spark, monkeypatch, size):
    pick = random.Random(7)
    words = "New York is a big city à la carte and \x1c \xa0x new\tyork, City; of: the\x0bthe the".split(" ")
    rows = [(i, pick.choice(["en", "fr", None]), " ".join(pick.choices(words, k=40))) for i in range(60)]
    rows += [(99, "en", None), (98, "en", ""), (97, "xx", "once"), rows[0], rows[0]]
    monkeypatch.setattr(collocations, "BLOCK", 1 << 20 if size > 40 else 50)
    real = collocations.phrase_counts
    monkeypatch.setattr(collocations, "phrase_counts", lambda docs: real(docs, size, 5))
    found = collocations.collocations(spark.createDataFrame(rows, DOCS)).orderBy("lang", "rank").collect()
    assert [(r.lang, r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found] == plain_collocations(rows)
    assert collocations.collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_full_tries_spill_every_window():
    text = " ".join(f"w{i % 37} x{i % 11}" for i in range(3000)).encode()
    totals = []
    for size, burst_at in ((10_000, 10_000), (60, 3)):
        trie, counts = collocations.PhraseTrie(size, burst_at), Counter()
        for _ in range(3):
            trie.add(text)
        for _, run in trie.runs(5, True):
            for r in collocations.pa.ipc.open_stream(run).read_all().to_pylist():
                counts[r["start"], r["next"]] += r["n"]
        totals.append(counts)
    assert totals[0] == totals[1] and sum(n for (_, after), n in totals[0].items() if after is None) == 18_000


def test_rates_match_direct_least_squares(spark):
    # Made-up posteriors of two domains; the targets leave every rate above zero.
    rows = [(i, 1 + i % 2, 10 + i, (i % 10) / 10 + 0.05, 0.95 - (i % 10) / 10) for i in range(40)]
    posteriors = spark.createDataFrame(rows, "doc_id long, n_rows long, tokens long, a double, b double")
    rates = [r.rate for r in posteriors.withColumn("rate", mixing.fit_rates(posteriors, {"a": 0.6, "b": 0.4})).orderBy("doc_id").collect()]
    n, p = np.array([r[1] * r[2] for r in rows], float), np.array([r[3:] for r in rows])
    multipliers = np.linalg.solve((p * n[:, None]).T @ p, p.T @ n - n.sum() * np.array([0.6, 0.4]))
    assert rates == pytest.approx((1 - p @ multipliers).tolist(), abs=2e-3) and min(rates) > 0


def test_rare_domains_keep_their_tokens_and_copies_change_nothing(spark):
    # Made-up labels: one text in 300 is toxic, and says so.
    labelled = [(prose("en", 40, i), "good") for i in range(3000)] + [(prose("en", 40, 5000 + i) + " you idiot clown", "toxic") for i in range(15)]
    docs = [(1, prose("en", 50, 9)), (2, prose("en", 50, 9) + " idiot clown"), (3, None), (2, prose("en", 50, 9) + " idiot clown")]
    labelled = spark.createDataFrame(labelled, "text string, domain string")

    def toxic(rows):
        found = mixing.domain_posteriors(spark.createDataFrame(rows, "doc_id long, text string"), labelled, ["good", "poor", "toxic"])
        return {r.doc_id: (r.tokens, r.toxic) for r in found.collect()}

    found = toxic(docs)
    assert found[1][1] < 0.02 and found[2][1] > 0.5 and found[3][0] == 0
    assert toxic(docs[:3]) == found


def test_addresses_confirm_no_part_of_themselves(spark):
    # Made-up credentials: an address beside a user name, and a bare key with both of its parts nearby.
    texts = ["docs at https://Example2.org/path/to/page user=admin", "user=admin https://example.org wJalrXUtnFEMI/K7MDENG/bPxRfiCYzEXAMPLEKEY"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    first, second = (r.text for r in secrets.redact_secrets(docs).orderBy("doc_id").collect())
    assert first == texts[0] and second == "user=admin https://example.org <secret>"


def test_long_words_fill_windows(spark):
    # Made-up turns in a script without spaces.
    turns = [(1, i, "user" if i % 2 == 0 else "assistant", "语" * 50_000) for i in range(2)]
    assert chat.training_windows(spark.createDataFrame(turns, TURNS)).count() == 2


def plain_segments(at, scores, cost):
    """The best segment, then the best ones of what is left on either side."""
    values = [-cost] * (max(at) + 1) if at else []
    for i, s in zip(at, scores, strict=True):
        values[i] = s

    def best(low, high):
        sums = [(sum(values[i:j]), -(j - i), i, j) for i in range(low, high) for j in range(i + 1, high + 1)]
        total, _, i, j = max(sums, default=(0, 0, 0, 0))
        return [*best(low, i), (total, i, j - 1), *best(j, high)] if total > 0 else []

    return best(0, len(values))


def test_segments_match_plain_search_and_take_linear_time():
    pick = random.Random(8)
    for _ in range(150):
        at = sorted(pick.sample(range(24), pick.randint(0, 12)))
        scores = [pick.randint(1, 9) + pick.random() for _ in at]
        found = toxicity.maximal_segments(at, scores, 2.0)
        assert [x[1:] for x in found] == [x[1:] for x in plain_segments(at, scores, 2.0)]
    many = [i * 40 for i in range(200_000)]
    assert len(toxicity.maximal_segments(many, [1.0] * len(many), 0.25)) == len(many)
