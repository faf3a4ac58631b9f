"""Token counts, spelling variants and phrases against brute force, on small made-up texts."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece

from salestar.llm import phrases, spelling_variants, token_counts

ODD = [None, "", " ", " \t\n", "one", "one", "a " * 3000, "x" * 20_000, "  Ünïcödé  日本 語日本😀 ", "<s>a</s> <0x41> ▁b▁▁", "line\n\nline\n", "​\x00", "trailing  "]


def frame(spark, texts, langs=("en",)):
    rows = [(i, text, langs[i % len(langs)], 7) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n int")


@pytest.mark.parametrize("common_chars", [4_000_000, 40, 1])
def test_token_counts_equal_the_model(spark, monkeypatch, common_chars):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices(["a", "th", "ing", " ", "  ", "\n", "é", "9", "'s", "!", ").", "日", "▁", "Word"], k=60)) for _ in range(300)]
    monkeypatch.setattr(token_counts, "COMMON_CHARS", common_chars)
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(frame(spark, texts), path).collect()}
    assert found == {i: (len((text or "").encode()), len(model.encode(text or ""))) for i, text in enumerate(texts)}
    assert token_counts.count_tokens(frame(spark, texts).limit(0), path).count() == 0
    repeated = frame(spark, ["two words"]).union(frame(spark, [None]))
    assert sorted(r["n_bytes"] for r in token_counts.count_tokens(repeated, path).collect()) == [0, 9]


def one_edit(a: str, b: str) -> bool:
    """Whether dropping or replacing one character of the longer word can give the other."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


@pytest.mark.parametrize(("slice_words", "cells"), [(8192, 4_000_000), (5, 100)])
def test_variants_equal_brute_force(spark, monkeypatch, slice_words, cells):
    monkeypatch.setattr(spelling_variants, "SLICE", slice_words)
    monkeypatch.setattr(spelling_variants, "CELLS", cells)
    rng = random.Random(2)
    counts = {"".join(rng.choices("abc", k=rng.randint(1, 7))): rng.choice([3, 3, 5, 8, 20, 50]) for _ in range(600)}
    counts |= {"é" * 300: 9, "é" * 299 + "e": 4, "lonely": 1}
    near = defaultdict(list)
    for a in counts:
        near[a] = [b for b in counts if a != b and one_edit(a, b)]
    form = {a: min(near[a], key=lambda b: (-counts[b], b), default=None) for a in counts}
    form = {a: b if b and counts[b] >= 2 * counts[a] else None for a, b in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling_variants.group_variants(words).collect()}
    assert found == {a: (counts[a], len(near[a]), form[a], counts.get(form[a]), root(a)) for a in counts}


def test_words_are_counted_with_repeatable_typing_errors(spark):
    texts = [*ODD, "Über ÜBER über naïve×naïve don't", *("some more words here " * 3 for _ in range(40))]
    expected = Counter()
    for doc_id, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            expected[word if h % 5 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    found = {r["word"]: r["n"] for r in spelling_variants.count_words(frame(spark, texts), typo_every=5).collect()}
    assert found == expected
    assert spelling_variants.group_variants(spelling_variants.count_words(frame(spark, texts).limit(0))).count() == 0


def brute_force_phrases(texts, langs, least, top):
    f, n = defaultdict(Counter), Counter()
    for i, text in enumerate(texts):
        lang = langs[i % len(langs)] or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    rows = []
    for lang, times in f.items():
        candidates = {p: a for p, a in times.items() if len(p) > 1 and a >= least}
        absorbed = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * times[p[i:j]]}
        scored = []
        for phrase, a in candidates.items():
            if phrase not in absorbed:
                score, _, left, right = min((2_000_000 * a // (times[phrase[:k]] + times[phrase[k:]]), k, times[phrase[:k]], times[phrase[k:]]) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        rows += [(lang, rank, phrase.decode(), -a, left, right, n[lang], -score) for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize(("range_bytes", "numbered", "stretch"), [(16_000_000, 65_535, 60_000), (2000, 40, 30)])
def test_phrases_equal_brute_force(spark, monkeypatch, range_bytes, numbered, stretch):
    rng = random.Random(3)
    vocabulary = ["the", "of", "New", "York", "city", "é", "日本", "a-b", "x\x1cy", "%%%"]
    texts = ODD + [" ".join(rng.choices(vocabulary, [9, 6, 3, 3, 2, 2, 1, 1, 1, 1], k=30)) + rng.choice([".", ", New York city!", "\tof the\n"]) for _ in range(150)] + ["hot pair " * 500]
    langs = ("en", "de", None)
    monkeypatch.setattr(phrases, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(phrases, "SAMPLED", 5)
    # Fewer words than fit 16 bits, so that several blocks and stretches arise.
    monkeypatch.setattr(phrases, "MOST_WORDS", numbered)
    monkeypatch.setattr(phrases, "STRETCH", stretch)
    found = phrases.collocations(frame(spark, texts, langs), least=12, top=50).collect()
    assert sorted(map(tuple, found)) == brute_force_phrases(texts, langs, 12, 50)
    assert phrases.collocations(frame(spark, texts, langs).limit(0)).count() == 0
