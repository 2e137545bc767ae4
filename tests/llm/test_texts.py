"""The text operators on small tables with odd rows, against plain Python."""

import os
import random
from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtside.llm import bpe, language_id, language_model, line_dedup, links, ngram_join, packing, quality_classifier, quality_rules, toxicity
from courtside.llm.calibration import Calibration
from courtside.llm.text import window_hashes, word_hashes

SCHEMA = "doc_id long, text string, n_words string"
ODD = ["", " \n\t ", None, "one", "a" * 5000, "É x \x0b y", "Σας ok", "x y\nx y\n" * 40]


def prose(seed, n, letters="abcdefghij"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(n))


def documents(spark, texts):
    """Texts with ids from 0, and a column that has the name of a computed one."""
    return spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], SCHEMA).repartition(2)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_hashes():
    words = word_hashes("The cat\x0bTHE\xa0cat the".encode(), lower=True)
    assert len(words) == 4 and words[0] == words[3] and len(set(words)) == 3
    assert len(word_hashes(b"ab " + b"x" * 9000)) == 2 and len(word_hashes(None)) == 0
    assert len(window_hashes(words, 5)) == 0 and len(window_hashes(words, 2)) == 3


def test_quality_rules_counts_and_verdicts(spark):
    good, junk = [prose(i, 80) for i in range(60)], [prose(i, 60).replace(" ", "*** ") for i in range(100, 110)]
    texts = [*good, *junk, *ODD, "a b c d e f a b c d e g h i j k l m n o"]
    rows = {r.doc_id: r for r in quality_rules.judge(documents(spark, texts), ["doc_id"]).collect()}
    assert all(rows[i].kept for i in range(60)) and not any(rows[i].kept for i in range(60, len(texts) - 1))
    last = rows[len(texts) - 1]
    assert (last.n_words, last.n_repeat_words, last.base_failed) == (20, 10, True)
    lines = rows[77]
    assert (lines.n_words, lines.n_dup_lines, lines.word_chars) == (160, 79, 160)
    assert quality_rules.judge(documents(spark, texts).limit(0), ["doc_id"]).count() == 0


def test_encoding_equals_the_library_and_packing_keeps_every_token(spark, tokenizer_file):
    reference = Tokenizer.from_file(tokenizer_file)
    draw = random.Random(3)
    letters = [*"abcinthe ABÉß'’.,!#<|>012½ΣςİกéЖ한語😀\n\x0b\x1c\x85́", "<|endoftext|>", "'s", "tion"]
    texts = [*ODD, *("".join(draw.choices(letters, k=draw.randint(1, 300))) for _ in range(300))]
    docs = documents(spark, texts)
    expected = [reference.encode(t or "", add_special_tokens=False).ids for t in texts]
    coded = {r.doc_id: r for r in bpe.encode_and_decode(docs, ["doc_id"], tokenizer_file).collect()}
    for i, ids in enumerate(expected):
        assert coded[i].ids == ids and coded[i].decoded == reference.decode(ids, skip_special_tokens=False)

    pieces = packing.pack(docs, tokenizer_file, length=64).collect()
    joined = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(joined.setdefault(p.doc_id, [])) and p.length <= 64
        joined[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert joined == {i: [*ids, 1] for i, ids in enumerate(expected)}
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n == 64 for s, n in sequences.items() if s != max(sequences))
    assert packing.pack(docs.limit(0), tokenizer_file).count() == 0


def near_copies():
    base = prose(1, 120).split()
    texts = [" ".join(base)] * 3
    for i in range(60):
        words = list(base)
        for j in range(1 + i % 6):
            words[(i * 7 + j * 17) % 120] = f"edit{i}x{j}"
        texts.append(" ".join(words).upper() if i % 2 else " ".join(words))
    return [*texts, *(prose(i, 50) for i in range(200, 220)), *ODD, *ODD]


@pytest.mark.parametrize("few", [2, 32])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, few):
    monkeypatch.setattr(ngram_join, "PART", 10)
    monkeypatch.setattr(links, "FEW_ITEMS", few)
    texts = near_copies()
    sets = []
    for t in texts:
        words = (t or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = ngram_join.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_repeated_lines_go_once(spark):
    line, other, long = prose(5, 30), prose(6, 30), prose(7, 900)
    texts = [f"{line}\nshort one", f"new {other}\n{line.upper()}!\nshort one", f"{long}\n{other}", long + " end", *ODD]
    found = {r.doc_id: r for r in line_dedup.dedup_lines(documents(spark, texts)).collect()}
    assert found[0].text == texts[0] and found[1].text == f"new {other}\nshort one"
    assert found[1].n_removed == 1 and found[6].text is None and found[4].text == "" and found[1].n_words == "own"
    assert found[2].text.startswith(long) and found[3].text == ""


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearly_equal_lines_are_found(spark):
    """Lines with up to a fifth of their words replaced, against their edit distances."""
    draw, texts = random.Random(4), []
    for i in range(300):
        words = prose(i, draw.randint(5, 40), "abcdefghijklmnop").split()
        texts.append(" ".join(words))
        for j in draw.sample(range(len(words)), draw.randint(1, max(1, len(words) // 5))):
            words[j] = prose(1000 + 50 * i + j, 1, "abcdefghijklmnop")
        texts.append(" ".join(words))
    near = {i + 1 for i in range(0, 600, 2) if 5 * distance(texts[i], texts[i + 1]) <= max(len(texts[i]), len(texts[i + 1]))}
    found = {r.doc_id for r in line_dedup.dedup_lines(documents(spark, texts)).filter("n_removed = 1").collect()}
    assert len(near) > 200 and found <= near and len(found) >= 0.95 * len(near), (len(found), len(near))


def test_lines_with_slips_in_half_of_their_words_are_found(spark):
    """Each slip is one letter changed, added or left out in a word of deliberately misspelt lines."""
    draw, texts = random.Random(6), []
    for i in range(300):
        words = prose(5000 + i, 12, "abcdefghijklmnop").split()
        texts.append(" ".join(words))
        for j in draw.sample(range(12), 6):
            word, at = words[j], draw.randrange(len(words[j]))
            words[j] = word[:at] + draw.choice(["q", "q" + word[at], "" if len(word) > 1 else "q"]) + word[at + 1 :]
        texts.append(" ".join(words))
    near = {i + 1 for i in range(0, 600, 2) if 5 * distance(texts[i], texts[i + 1]) <= max(len(texts[i]), len(texts[i + 1]))}
    found = {r.doc_id for r in line_dedup.dedup_lines(documents(spark, texts)).filter("n_removed = 1").collect()}
    assert len(near) > 200 and found <= near and len(found) >= 0.9 * len(near), (len(found), len(near))


def test_lines_with_the_same_words_in_other_places_are_not_compared(spark, monkeypatch):
    compared, groups = [], line_dedup.similar_groups

    def counted(blocks, verify, **options):
        def count(pairs):
            compared.append(pairs.count())
            return verify(pairs)

        return groups(blocks, count, **options)

    monkeypatch.setattr(line_dedup, "similar_groups", counted)
    lines = []
    for i in range(4):
        words = prose(7000 + i, 30, "abcdefghijklmnop").split()
        words[8 * i] = "extraordinarily incomprehensible"
        lines.append(" ".join(words))
    assert line_dedup.dedup_lines(documents(spark, lines)).filter("n_removed > 0").count() == 0
    assert sum(compared) == 0
    assert line_dedup.dedup_lines(documents(spark, [*lines, lines[2] + " end"])).filter("n_removed > 0").count() == 1
    assert sum(compared) == 1


def test_long_lines_with_replaced_and_misspelt_words(spark):
    """The misspelt line is made up: every other word has a wrong first letter."""
    first, second, third = (prose(i, 200, "abcdefghijklmnop") for i in (31, 32, 33))
    replaced = " ".join(prose(400 + i, 1) if i % 8 == 0 else w for i, w in enumerate(first.split()))
    misspelt = " ".join("q" + w[1:] if i % 2 else w for i, w in enumerate(second.split()))
    other_end = third[:400] + prose(34, 130, "abcdefghijklmnop")
    texts = [first, replaced, second, misspelt, third, other_end]
    assert [5 * distance(a, b) <= max(len(a), len(b)) for a, b in zip(texts[::2], texts[1::2], strict=True)] == [True, True, False]
    found = {r.doc_id: r.n_removed for r in line_dedup.dedup_lines(documents(spark, texts)).collect()}
    assert found == {0: 0, 1: 1, 2: 0, 3: 1, 4: 0, 5: 0}


def test_text_put_in_front_of_a_long_line(spark):
    long = prose(1, 2000)
    texts = [long, f"{prose(2, 30)} {long} {prose(4, 30)}", f"{prose(3, 600)} {long}"]
    assert [len(t) > 1.25 * len(long) for t in texts] == [False, False, True]
    found = {r.doc_id: r.n_removed for r in line_dedup.dedup_lines(documents(spark, texts)).collect()}
    assert found == {0: 0, 1: 1, 2: 0}


def test_toxicity_and_quality_on_held_out_texts(spark):
    """The marked words are made up for this test."""
    texts = [prose(i, 60) + (f" zzqu{'abcdefgh'[i % 8]} zzqui" if i % 3 == 0 else "") for i in range(240)] + ODD
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)] + [(900, 1), (901, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, ["doc_id"], toxicity.fit_toxicity(docs, labels)).collect()}
    assert all((scores[i] >= 0.7) == (i % 3 == 0) for i in range(160, 240)) and scores[240] < 0.5
    none = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, ["doc_id"], none).filter("toxicity != 0").count() == 0

    texts = [prose(i, 60) if i % 3 else prose(i, 60).replace(" ", "## ") for i in range(240)] + ODD
    docs, labels = documents(spark, texts), labels.select("doc_id", (1 - F.col("toxic")).alias("quality"))
    scores = {r.doc_id: r.quality for r in quality_classifier.score_quality(docs, ["doc_id"], quality_classifier.fit_quality(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(160, 240)) and all(0 <= s <= 1 for s in scores.values())
    none = quality_classifier.fit_quality(docs, labels.limit(0))
    assert quality_classifier.score_quality(docs, ["doc_id"], none).filter("quality != 0").count() == 0


def test_quality_does_not_depend_on_the_size_of_the_sample(spark, monkeypatch):
    """Texts that do not tell their label: five of six are good, so each is good with about that probability."""
    docs = documents(spark, [prose(i, 40) for i in range(900)])
    labels = docs.select("doc_id", (F.col("doc_id") % 6 > 0).cast("int").alias("quality"))
    means = []
    for most in (20_000, 100):
        monkeypatch.setattr(quality_classifier, "FIT_DOCUMENTS", most)
        scored = quality_classifier.score_quality(docs, ["doc_id"], quality_classifier.fit_quality(docs, labels))
        means.append(scored.agg(F.avg("quality")).first()[0])
    assert abs(means[0] - 5 / 6) < 0.08 and abs(means[1] - means[0]) < 0.12, means


def test_languages_and_spans(spark):
    letters = {"aa": "abcdef", "bb": "uvwxyz", "cc": "абвгде"}
    texts = [(prose(i, 40, letters[k]), k) for i in range(40) for k in letters]
    docs = spark.createDataFrame([(i, t, k if i < 90 else None) for i, (t, k) in enumerate(texts)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs)
    found = {r.doc_id: r for r in language_id.identify(docs, ["doc_id"], model).collect()}
    assert all(found[i].language == k for i, (_, k) in enumerate(texts))
    mixed = f"{texts[0][0]} {texts[1][0]}"
    assert [(a, b, k) for a, b, k, _ in model.spans(mixed.encode())] == [(0, 40, "aa"), (40, 80, "bb")]
    odd = {r.doc_id: r for r in language_id.identify(documents(spark, [None, "", "12 !"]), ["doc_id"], model).collect()}
    assert all(r.language == "und" and r.language_share == 0 for r in odd.values())


def test_viterbi_path_is_the_best_one():
    draw = np.random.default_rng(1)
    for n in (2, 3, 4) * 10:
        scores = draw.normal(0, 3, (6, n))
        paths = list(product(range(n), repeat=6))
        value = lambda path: scores[range(6), path].sum() - 2.0 * np.count_nonzero(np.diff(path))
        assert abs(value(language_id.best_path(scores, 2.0)) - max(map(value, paths))) < 1e-9


def test_two_languages_that_share_a_text():
    """The third language comes second everywhere, so it has the best total without being right anywhere."""
    scores = np.array([[0.0, -1, -6]] * 10 + [[-6.0, -1, 0]] * 10)
    assert language_id.best_path(scores, 12.0).tolist() == [0] * 10 + [2] * 10


def test_tables_without_rows_or_labels(spark):
    docs = documents(spark, ["one two three", None])
    none = docs.limit(0)
    model = language_id.fit_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert [r.language for r in language_id.identify(docs, ["doc_id"], model).collect()] == ["und", "und"]
    assert language_model.score(none, ["doc_id"], F.lit(True)).count() == 0
    assert line_dedup.dedup_lines(none).count() == 0 and ngram_join.near_duplicates(none).count() == 0
    assert language_id.identify(none, ["doc_id"], language_id.fit_languages(none.withColumn("lang", F.lit("aa")))).count() == 0


def test_line_dedup_keeps_columns_of_any_name(spark):
    line = prose(1, 20)
    docs = documents(spark, [line, f"{line}\nnew"]).withColumns({"places": F.lit(1), "row": F.lit(2), "document": F.lit(3), "a.b": F.lit(4)})
    found = sorted(line_dedup.dedup_lines(docs).collect(), key=lambda r: r.doc_id)
    assert [tuple(r) for r in found] == [(0, line, "own", 1, 2, 3, 4, 1, 0), (1, "new", "own", 1, 2, 3, 4, 2, 1)]


def test_language_model_scores(spark):
    texts = [("the cat sat on " if i % 2 else "le chat dort sur ") * 20 + prose(i, 5) for i in range(120)] + ODD
    docs = documents(spark, texts)
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for ws in tokens[:100] for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    rows = {r.doc_id: r for r in language_model.score(docs, ["doc_id"], F.col("doc_id") < 100).collect()}
    for i, words in enumerate(tokens):
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert abs(rows[i].base_score - sum(log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)) < 1e-6
    assert all(rows[i].score > rows[i].base_score for i in range(100, 120))


def test_tokens_of_joined_texts_and_their_gradients():
    """Texts are split together, and gradients are added for many rows at once; both as one by one."""
    texts = [t.encode() if t else None for t in ["a b", "B", *ODD, prose(1, 60_000), " end "]]
    words, suffixes, sizes = language_model.tokens(texts)
    alone = [language_model.tokens([t]) for t in texts]
    assert sizes.tolist() == [len((t or b"").split()) + 1 for t in texts]
    assert (words == np.concatenate([w for w, _, _ in alone])).all() and (suffixes == np.concatenate([s for _, s, _ in alone])).all()
    assert all((w[:-1] == word_hashes(t, lower=True)).all() and w[-1] == language_model.END for t, (w, _, _) in zip(texts, alone, strict=True))

    draw = np.random.default_rng(2)
    rows, values = np.minimum(draw.zipf(1.3, (900, 3)), 500), draw.normal(size=(900, 4)).astype(np.float32)
    numbers, sums = language_model.sums_by_row(values, rows)
    expected = np.zeros((501, 4))
    np.add.at(expected, rows.ravel(), np.repeat(values, 3, axis=0))
    assert numbers.tolist() == np.unique(rows).tolist() and np.abs(sums - expected[numbers]).max() < 1e-3


def test_calibration_rises():
    fitted = Calibration(np.array([3.0, 1, 2, 2, 5, 4]), np.array([1, 0, 1, 0, 1, 0]))
    values = fitted(np.array([0.0, 1, 2, 3, 4, 5, 9]))
    assert (np.diff(values) >= 0).all() and 0 < values[0] < values[-1] < 1
