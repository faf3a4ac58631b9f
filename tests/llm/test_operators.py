"""The corpus operators against brute force, exact round trips and held-out labels, on small made-up texts."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from salestar.llm import byte_bpe, decontamination, hidden_markov, jaccard_join, license_scan, line_dedup, quality_rules, surrogates, toxicity, url_filter
from salestar.llm.components import connected_components

ODD = [None, "", " \t\n", "one", "one", "a " * 5000, "x" * 20_000, "Ünïcödé 日本 😀", "line\n\nline\n"]


def frame(spark, texts):
    return spark.createDataFrame([(i, text, "kept") for i, text in enumerate(texts)], "doc_id long, text string, score string")


def prose(seed: int, words: int) -> str:
    """Made-up words that no two seeds share in the same order."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words))


def edited(text: str, seed: int, edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = "edit"
    return " ".join(words)


def test_components_reach_along_chains(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 102), (7, 7), (None, 3), (2, 1)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100, 102: 100}


def test_bpe_matches_the_public_encoder_and_decodes(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_bpe.parse_ranks(byte_bpe.read_rank_file(path))
    public = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices(["a", "th", "ing", " ", "  ", "\n", "é", "9", "'s", "!", "", " "], k=60)) for _ in range(300)]
    rows = byte_bpe.decode(byte_bpe.encode(frame(spark, texts), path), path).collect()
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert memoryview(row["token_ids"]).cast("I").tolist() == public.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode() and row["score"] == "kept"


def test_jaccard_groups_equal_brute_force(spark, monkeypatch):
    base = [prose(seed, 80) for seed in range(6)]
    texts = ODD + base + base[:2] + [edited(base[k], 10 * k + e, e) for k in range(6) for e in (1, 2, 3, 5)] + [base[0] + " " + base[1]]
    # Short texts and the same with words in front, which are rarer than all that both hold.
    texts += [prose(60, 7), "more " + prose(60, 7), prose(61, 10), "two more " + prose(61, 10)]
    monkeypatch.setattr(jaccard_join, "PIVOTS", 4)  # so that a group needs several rounds
    monkeypatch.setattr(jaccard_join, "CHUNK", 3)
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_groups(frame(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


@pytest.mark.parametrize("max_windows", [200_000, 7])
def test_passages_equal_brute_force(spark, max_windows):
    items = [prose(50, 14), "Two words", prose(51, 10), None, "", prose(50, 14)]
    texts = ODD + [prose(1, 30) + " " + items[0].upper() + ", " + prose(2, 5), items[2][:-3], "so two, WORDS two words", prose(3, 40)]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for row in decontamination.find_passages(frame(spark, texts), benchmark, max_windows=max_windows).collect():
        text, hit, owners = words(texts[row["doc_id"]]), set(), set()
        for item, item_text in enumerate(items):
            own = words(item_text)
            size = min(10, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(text) - size + 1):
                if tuple(text[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    owners.add(str(item))
        assert row["n_words"] == len(text) and row["items"] == sorted(owners)
        assert {i for span in row["spans"] for i in range(span["start"], span["end"])} == hit


def test_toxicity_learns_disguised_words_and_spares_clean_texts(spark):
    # "grumbleface" stands in for an insult; the texts are made up.
    texts = [prose(i, 60) + (" you grumbleface " + prose(i + 500, 5) if i % 4 == 0 else "") for i in range(240)]
    docs = frame(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.train(docs, labels)
    assert "grumbleface" in model.weights
    tests = ["what a GRUMBL3FACE", "grumblеfасe!", prose(900, 50), None, ""]  # the second has Cyrillic letters
    scores = {r["doc_id"]: r["score"] for r in toxicity.measure(frame(spark, tests), model).collect()}
    assert min(scores[0], scores[1]) >= 0.7 > max(scores[2], scores[3], scores[4])
    excused = toxicity.train(docs, labels, exceptions=["grumbleface cake"])
    assert toxicity.measure(frame(spark, ["a grumbleface cake"]), excused).first()["n_matches"] == 0
    assert toxicity.train(docs.limit(0), labels.limit(0)).weights == {}


def test_quality_counts_equal_brute_force(spark):
    passage = prose(1, 12)
    texts = ODD + [f"{passage} {prose(2, 9)} {passage}", "a b c d e f g h " * 4, "# | $ x\ny\ny\n \ny", prose(3, 8), f"\n{passage}\n{passage}\n"]
    for row in quality_rules.measure(frame(spark, texts)).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected


def test_cutoffs_are_proven_per_stratum(spark):
    # 3,000 good texts without symbols and 100 bad ones full of them; the small stratum has too few to prove anything.
    rows = [("big", True, 0.0)] * 3000 + [("big", False, 0.6)] * 100 + [("small", True, 0.0)] * 50 + [("small", False, 0.6)] * 9
    shares = [F.lit(0.0).alias(rule) for rule in quality_rules.CUTOFFS if rule != "symbol_share"]
    labelled = spark.createDataFrame(rows, "stratum string, good boolean, symbol_share double").select("*", *shares)
    assert [tuple(r) for r in quality_rules.proven_cutoffs(labelled).collect()] == [("big", "symbol_share", 0.5)]
    tail = spark.range(1).select(quality_rules.binomial_tail(F.lit(20), F.lit(2).cast("long"), 0.1)).first()[0]
    assert tail == pytest.approx(0.676927, abs=1e-5)


def test_repeated_lines_keep_their_first_occurrence(spark):
    line, other = prose(1, 40), prose(2, 40)
    near = line[:-1] + ("a" if line[-1] != "a" else "b")
    texts = [f"{line}\n{other}", f"own line of five words\n{near}", f"{line}\nshort", None, "", "short", other.upper()]
    found = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(frame(spark, texts)).collect()}
    assert found == {0: texts[0], 1: "own line of five words", 2: "short", 3: None, 4: "", 5: "short", 6: ""}
    assert line_dedup.dedup_lines(frame(spark, texts).limit(0)).count() == 0


def kept_lines(spark, lines):
    return {r["doc_id"] for r in line_dedup.dedup_lines(frame(spark, lines)).collect() if r["text"]}


def test_lines_with_one_changed_word_are_found(spark):
    lines = [prose(seed, seed) for seed in range(8, 31)]
    for words in [line.split() for line in lines]:
        lines += [" ".join(words[:at] + ["xy"] + words[at + 1 :]) for at in range(len(words))]
    group = list(range(len(lines)))
    for a, b in combinations(range(len(lines)), 2):
        one, other = lines[a].split(), lines[b].split()
        changed = [max(len(x), len(y)) for x, y in zip(one, other, strict=False) if x != y]
        if len(one) == len(other) and len(changed) == 1 and changed[0] <= max(len(lines[a]), len(lines[b])) // 10:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    # Words that share letters need fewer edits than counted here, which can only join more lines.
    assert len(set(group)) < len(lines) / 2 and kept_lines(spark, lines) <= set(group)


def test_lines_with_a_tenth_of_their_words_changed_are_found(spark):
    # Words that an edit replaces have at most as many letters as the line allows edits for each.
    lines = []
    for seed in range(300):
        words = prose(seed, 8 + seed % 80).split()
        changed, rng = list(words), random.Random(seed)
        short = [i for i, word in enumerate(words) if len(word) <= 4]
        for i in rng.sample(short, min(len(short), max(1, len(words) // 12))):
            changed[i] = "xyz"[: len(words[i])]
        if seed % 3 == 0 and len(words) > 12:
            del changed[rng.randrange(len(changed))]
        lines += [" ".join(words), " ".join(changed)]
    pairs = spark.createDataFrame([(i, lines[i], lines[i + 1]) for i in range(0, 600, 2)], "i long, a string, b string")
    near = {r["i"] + 1 for r in pairs.where("levenshtein(a, b) <= floor(greatest(length(a), length(b)) * 0.1)").collect()}
    kept = kept_lines(spark, lines)
    assert len(near) > 250 and len(near - kept) >= 0.95 * len(near)
    assert kept >= set(range(600)) - near


def test_blocks_are_the_majority_of_their_words():
    rng = random.Random(1)
    words = [[rng.getrandbits(64) for _ in range(n)] for n in (1, 2, 3, 8, 40)]
    blocks = np.repeat(np.arange(5), [len(w) for w in words])
    found = line_dedup.simhashes(np.array(sum(words, []), np.uint64), blocks, 6)
    assert found.tolist() == [sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in w) > len(w)) for w in words] + [0]


def test_edits_are_counted_exactly(spark):
    rng, rows = random.Random(3), []
    for size in [*range(60), 300, 700]:
        line = "".join(rng.choices("abcé ", k=size))
        changed = list(line)
        for _ in range(rng.randint(0, 2 + size // 8)):
            at = rng.randrange(len(changed) + 1)
            changed[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "bc"])
        rows += [(line, "".join(changed)), (line, "".join(rng.choices("abcé ", k=size)))]
    for row in spark.createDataFrame(rows, "a string, b string").selectExpr("a", "b", "levenshtein(a, b) as edits").collect():
        assert [line_dedup.within_edits(row["a"], row["b"], row["edits"] + more) for more in (0, 1)] == [True, True]
        assert row["edits"] == 0 or not line_dedup.within_edits(row["a"], row["b"], row["edits"] - 1)


def test_lines_of_few_words_are_compared(spark):
    passage = "春眠不覚暁処処聞啼鳥夜来風雨声花落知多少"
    assert kept_lines(spark, [passage, "end of paragraph", passage, "End of paragraph.", passage[:9] + "山" + passage[10:], "short", "short"]) == {0, 1, 5, 6}


def test_gradually_changing_lines_form_one_group(spark):
    words = prose(70, 40).split()
    family = [" ".join(["changed"] * n + words[n:]) for n in range(0, 20, 2)]
    assert kept_lines(spark, family) == {0}


def test_lines_that_leaders_connect_are_not_compared_again(spark, monkeypatch):
    words, alike, steps = prose(70, 60).split(), line_dedup.alike, []
    copies = [" ".join("xyzw" if i % 12 == n else word for i, word in enumerate(words)) for n in range(12)]

    def watched(docs, lines, pairs):
        found = alike(docs, lines, pairs)
        steps.append([{(row["a"], row["b"]) for row in table.collect()} for table in (pairs, found)])
        return found

    monkeypatch.setattr(line_dedup, "alike", watched)
    assert kept_lines(spark, [" ".join(words), *copies]) == {0}
    (_, connected), (compared, _) = steps
    group = {key: key for pair in connected | compared for key in pair}
    for a, b in connected:
        group = {key: group[a] if own == group[b] else own for key, own in group.items()}
    assert connected and all(group[a] != group[b] for a, b in compared)


def test_pairs_compared_together_keep_their_own_distances():
    rng = random.Random(4)
    lines = ["".join(rng.choices("abé", k=size)) for size in (1, 7, 8, 9, 63, 64, 65, 500)]
    pairs = [(a, b, most) for a in lines for b in (a, a[1:], a[:-1] + "x", "x" + a[1:-1] + "yz") for most in range(4)]
    assert line_dedup.pairs_within_edits(pairs) == [line_dedup.within_edits(*pair) for pair in pairs]


def test_language_model_beats_word_frequencies_on_held_out_texts(spark):
    rng = random.Random(5)
    topics = [[prose(100 * t + i, 1) for i in range(40)] for t in range(3)]
    texts = [" ".join(rng.choices(topics[i % 3], k=60)) for i in range(300)] + [None, "", "never seen"]
    docs = frame(spark, texts).withColumn("training", F.col("doc_id") % 10 != 0)
    rows = hidden_markov.score_texts(docs).where("doc_id < 300 and not training").collect()
    assert sum(r["score"] for r in rows) > 0.8 * sum(r["base_score"] for r in rows)
    assert hidden_markov.score_texts(docs.where("not training")).count() == 31


def test_expected_counts_of_states():
    """They equal those of a plain forward-backward pass, and working them out holds few numbers at a time."""
    rng = np.random.default_rng(3)
    states = hidden_markov.States.first(np.full(hidden_markov.SYMBOLS, 1 / hidden_markov.SYMBOLS))
    texts = [rng.integers(0, hidden_markov.SYMBOLS, size).astype(np.int16) for size in (1, 2, 9, 40, hidden_markov.RUN)]
    n = hidden_markov.STATES
    starts, moves, seen = np.zeros(n), np.zeros((n, n)), np.zeros((n, hidden_markov.SYMBOLS))
    for text in texts:
        emit = states.emit[:, text] * 1e4
        before, after = [states.start * emit[:, 0]], [np.ones(n)]
        for t in range(1, len(text)):
            before.append(before[-1] @ states.move * emit[:, t])
            after.insert(0, states.move @ (emit[:, -t] * after[0]))
        whole = before[-1].sum()
        starts += before[0] * after[0] / whole
        for t, symbol in enumerate(text):
            seen[:, symbol] += before[t] * after[t] / whole
            if t:
                moves += before[t - 1][:, None] * states.move * (emit[:, t] * after[t]) / whole
    np.testing.assert_allclose(states.expected(texts), np.concatenate([starts, moves.ravel(), seen.ravel()]), rtol=1e-9, atol=1e-12)
    tracemalloc.start()
    states.expected([rng.integers(0, hidden_markov.SYMBOLS, 500_000).astype(np.int16)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40_000_000


def test_url_rules_and_models(spark):
    rules = [url_filter.Rule("net", "/", "block"), url_filter.Rule("good.net", "/en/", "allow")]
    urls = [None, "no scheme", "http://A.net/x?q", "https://m.good.net/en/1#a", "http://good.net", "http://notnet/x"]
    urls += [f"http://spam{i}.bad.net/pills/{i}" for i in range(100)] + [f"http://s{i}.good.net/en/story-{i}" for i in range(100)] + ["http://x.org/en/story-7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge(pages, rules).collect()}
    assert found[0][:3] == found[1][:3] == ("", "", None)
    assert found[2] == ("a.net", "/x", "net/", "block") and found[3] == ("m.good.net", "/en/1", "good.net/en/", "allow")
    assert found[4][:3] == ("good.net", "", None) and found[5][2] is None and found[206][3] == "allow"


def test_surrogates_keep_format_and_identity(spark):
    # All persons, addresses and numbers here are made up.
    texts = ["Write ann.lee@mail.example.com or call +1 (212) 555-0100.", "ann.lee@mail.example.com from 10.20.30.40", "Ms. Ann Smith met Mr. Bob Smith; Ms. Smith left.", "Nothing here 12.", None, ""]
    found = {r["doc_id"]: r["text"] for r in surrogates.replace_entities(frame(spark, texts), "key").collect()}
    mail = re.search(r"\S+@\S+\.com", found[0])[0]
    assert re.fullmatch(r"Write [a-z]{3}\.[a-z]{3}@[a-z]{4}\.[a-z]{7}\.com or call \+1 \(\d{3}\) \d{3}-\d{4}\.", found[0]) and found[1].startswith(mail)
    assert "ann" not in found[0] + found[1] and "10.20.30.40" not in found[1]
    names = re.fullmatch(r"Ms\. (\w+) (\w+) met Mr\. (\w+) (\w+); Ms\. (\w+) left\.", found[2]).groups()
    assert names[1] == names[3] == names[4] != "Smith" and names[0] in surrogates.GIVEN["latin", "f"] and names[2] in surrogates.GIVEN["latin", "m"]
    assert found[3] == texts[3] and found[4] is None and found[5] == ""
    # Two-letter addresses have few surrogates: all stay distinct.
    short = [f"{a}@b.co" for a in "abcdefghijkl"]
    assert len({r["text"] for r in surrogates.replace_entities(frame(spark, short), "key").collect()}) == len(short)


def test_surrogates_need_a_key(spark):
    with pytest.raises(ValueError):
        surrogates.replace_entities(frame(spark, ["text"]), "")


def test_secrets_in_capitals_are_replaced(spark):
    # The keys are made up.
    small, mixed = "9233a8ec" * 5, "9233A8ec" * 5
    found = [r["text"] for r in surrogates.replace_entities(frame(spark, [f"key {small.upper()}.", f"key {small}.", f"key {mixed}."]), "key").orderBy("doc_id").collect()]
    assert re.fullmatch(r"key [0-9A-F]{40}\.", found[0]) and small.upper() not in found[0]
    assert found[1] == "key " + found[0][4:].lower() and found[2].lower() == found[1] != f"key {small}."


def test_licences_come_from_the_nearest_directory(spark):
    files = [("a/LICENSE", license_scan.TEMPLATES["MIT"]), ("a/b/LICENSE", license_scan.TEMPLATES["Apache-2.0"]), ("a/b/c/x", "code"), ("a/y", "code"), ("z", None), (None, ""), ("a/w", prose(1, 30) + "\n" + license_scan.TEMPLATES["GPL-3.0"])]
    found = {r["path"]: (r["license"], r["inherited_from"]) for r in license_scan.scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", None), "a/b/LICENSE": ("Apache-2.0", None), "a/b/c/x": ("Apache-2.0", "a/b"), "a/y": ("MIT", "a"), "z": (None, None), None: (None, None), "a/w": ("GPL-3.0", None)}
