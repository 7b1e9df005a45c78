"""Corpus operators against brute force, exact round trips and hand-worked rows.

All texts, dialogues and licence notices here are made up for the tests.
"""

import collections
import contextlib
import hashlib
import itertools
import os
import random
import textwrap
import threading

import numpy as np
import pytest

from fleetbook.llm import (bpe, chat, decontaminate, licenses, lines, neardup, quality, scoring, sharding,
                           texts, warc)
from fleetbook.session import fresh_folder

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
DOCS = "doc_id long, text string"


def sentence(rnd, n):
    return " ".join("".join(rnd.choice("abcdeioxz") for _ in range(rnd.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def codec():
    with open(RANKS, "rb") as f:
        return bpe.Codec(f.read())


def test_encoding_equals_tiktoken(codec):
    import tiktoken
    pattern = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
    other = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=codec.vocabulary.ranks, special_tokens={})
    rnd = random.Random(3)
    odd = ["", " ", "  a  b \n\n c ", "it's 'Re", "x\x1cy \x85z", "１２ ½² 日本語", "é́ 😀😀", "-" * 300,
           "<|endoftext|>", "a" * 500, sentence(rnd, 500)]
    odd += ["".join(rnd.choice("ab '1½.\n\té—") for _ in range(40)) for _ in range(200)]
    for text in odd:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_new_words_are_encoded_without_merging(codec, monkeypatch):
    words = sentence(random.Random(4), 300)
    expected = codec.encode(words)
    with open(RANKS, "rb") as f:
        new = bpe.Codec(f.read())
    monkeypatch.setattr(new.vocabulary, "merged", None)  # far slower than undoing merges
    assert new.encode(words) == expected


def test_halves_may_rank_behind_the_whole():
    import base64

    import tiktoken
    # Ranks made up for the test: "bc", a half of "abc", comes after it.
    tokens = [*(bytes([b]) for b in range(256)), b"abc", b"bc", b"ab", b"cab"]
    codec = bpe.Codec(b"\n".join(b"%s %d" % (base64.b64encode(t), i) for i, t in enumerate(tokens)))
    other = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks={t: i for i, t in enumerate(tokens)},
                              special_tokens={})
    for text in ("".join(t) for n in range(1, 7) for t in itertools.product("abc", repeat=n)):
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == other.encode_ordinary(text), text


def test_appends_and_edits_equal_a_new_encoding(codec):
    piece = bpe.PrefixEncoding(codec.vocabulary, b" unbeliev")
    piece.append(b"ably")
    assert piece.ids() == bpe.PrefixEncoding(codec.vocabulary, b" unbelievably").ids()
    piece.replace(3, 5, b"der")
    assert piece.ids() == bpe.PrefixEncoding(codec.vocabulary, b" underlievably").ids()


def test_encoded_rows_keep_other_columns(spark):
    rows = spark.createDataFrame([(1, None, 9), (2, "a b", 8)], "doc_id long, text string, N_Tokens int")
    got = {r.doc_id: r for r in bpe.encode_texts(rows, RANKS).collect()}
    assert got[1].n_tokens == 0 and got[1].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[2].n_tokens == 2 and got[2].text == "a b"


def test_archive_round_trip(spark):
    long = "<p>" + "x" * 100
    rows = [(3, "u3", long), (1, "u\r\n1", long), (2, None, "short"), (4, "u4", "short"), (5, "u5", None)]
    folder = fresh_folder(spark, "warc-test")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in warc.read_archive(spark, folder).collect()}
    for page, _, html in rows:
        r, raw = got[page], (html or "").encode()
        assert bytes(r.payload) == raw and r.payload_digest == hashlib.sha256(raw).hexdigest() and r.verified
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        length = int(head.split(b"Content-Length: ")[1])
        assert len(block) == length + 4 and block.endswith(b"\r\n\r\n")
    assert {p: (r.record_type, r.refers_to) for p, r in got.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("response", None), 5: ("response", None)}


def test_shards_are_balanced_and_gapless(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.randint(10, 400)) for i in range(4000)] + [(None, 5), (7, None)]
    got = sharding.shard_rows(spark.createDataFrame(rows, "id long, size long"), "id", "size", 8).collect()
    loads, slots = collections.Counter(), collections.defaultdict(list)
    for r in got:
        loads[r.shard] += r.size or 0
        slots[r.shard].append(r.slot)
    assert len(got) == len(rows) and max(loads.values()) - min(loads.values()) <= 0.02 * sum(loads.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_one_more_shard_moves_few_cells():
    sizes = dict.fromkeys(range(0, sharding.RING_CELLS, 16), 10)
    before, after = (sharding.place_cells(sizes, n, slack=0.25) for n in (20, 21))
    assert sum(before[c] != after[c] for c in sizes) < 0.2 * len(sizes)


def test_every_participant_is_the_assistant_once(spark):
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 3, None, "Yes"),
            (None, 0, "ann", "Alone"), (2, 0, "system", "Nobody")]
    told = chat.render_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {(r.conv_id, r.perspective): r for r in chat.dialogue_texts(told).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (1, "unknown"), (None, "ann"), (2, None)}
    ann = got[1, "ann"]
    assert ann.text == ("<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nHi <| im_end|><|im_end|>\n"
                        "<|im_start|>user name=bob\n<|im_end|>\n<|im_start|>user name=unknown\nYes<|im_end|>\n")
    assert [ann.text[s.start:s.end] for s in ann.trained] == ["Hi <| im_end|><|im_end|>\n"]


def test_repeated_lines_keep_the_earliest(spark):
    base = "the quick brown fox jumps over the lazy dog today"
    rows = [(1, base + "\nshort"), (2, base.upper() + "\nshort"), (3, base.replace("fox", "cat")),
            (4, base.replace(" lazy", "")), (5, base.replace("fox", "red fox")),
            (6, base.replace("fox", "cat").replace("dog", "cow")), (7, None), (8, "")]
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    # 6 differs from 1 by two words, but from 3 by one.
    assert got == {1: rows[0][1], 2: "", 3: "", 4: "", 5: "", 6: "", 7: None, 8: ""}


def test_short_and_unspaced_lines_are_compared(spark):
    chinese = "这是一个没有空格的段落它应该和其他文字一样被比较和删除"
    rows = [(1, f"All rights reserved.\n{chinese}\n\nYes"), (2, f"all  rights reserved.\n{chinese}\n\nNo"),
            (3, "All rights reserved!\n" + chinese.replace("空", "白")), (4, "All lefts reserved.\nNo\nOn"),
            (5, chinese[::-1])]
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: rows[0][1], 2: "\nNo", 3: "", 4: "All lefts reserved.\nOn", 5: rows[4][1]}


def one_word_apart(a, b):
    """Whether one word replaced, added or missing makes two lists of words equal."""
    if len(a) < len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return len(a) - len(b) < 2 and a[i + 1:] == b[i + (len(a) == len(b)):]


def test_repeated_lines_equal_brute_force(spark):
    rnd = random.Random(12)
    bases = [[rnd.choice("abc") for _ in range(n)] for n in (4, 5, 7, 8, 9, 10, 11)]
    rows = []
    for doc in range(60):
        made = []
        for _ in range(rnd.randint(1, 6)):
            words = list(rnd.choice(bases))
            for _ in range(rnd.randint(0, 3)):
                at = rnd.randrange(len(words))
                words[at:at + rnd.randint(0, 1)] = [rnd.choice("abcXY") for _ in range(rnd.randint(0, 1))]
            made.append(rnd.choice([" ", "  ", "\t"]).join(words))
        rows.append((doc, "\n".join(made)))
    seen, expected = [], {}
    for doc, text in rows:
        left = []
        for line in text.split("\n"):
            words = line.lower().split()
            again = len(words) > 0 and (words in seen or len(words) >= 8 and any(
                len(other) >= 8 and one_word_apart(words, other) for other in seen))
            seen.append(words)
            left += [] if again else [line]
        expected[doc] = "\n".join(left)
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.text for r in got} == expected
    assert all(r.n_lines == dict(rows)[r.doc_id].count("\n") + 1 for r in got)


def test_near_duplicates_form_classes(spark):
    rnd = random.Random(1)
    base = sentence(rnd, 300).split()
    near = base[:150] + ["changed"] + base[151:]
    rows = [(4, " ".join(base)), (2, " ".join(near)), (9, " ".join(base)), (5, sentence(rnd, 300)), (6, None),
            (7, None), (8, ""), (3, "  "), (1, "two words"), (10, "two  words")]
    got = {r.doc_id: r.class_id for r in neardup.near_duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {4: 2, 2: 2, 9: 2, 5: 5, 6: 6, 7: 7, 8: 3, 3: 3, 1: 1, 10: 1}


def test_sketches_estimate_probability_jaccard():
    rnd = np.random.default_rng(2)
    close = []
    for _ in range(60):
        hashes = np.sort(rnd.integers(0, 1 << 62, 120, np.uint64))
        weights = rnd.integers(1, 5, 120).astype(float)
        a, b = (hashes[:100], weights[:100]), (hashes[20:], weights[20:])
        found = neardup.sketches(np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]]), [100, 100])
        direct = sum(1 / sum(max(x.get(e, 0) / x[d], y.get(e, 0) / y[d]) for e in {*x, *y})
                     for x, y in [(dict(zip(*a)), dict(zip(*b)))] for d in {*x} & {*y})
        assert neardup.probability_jaccard(a, b) == pytest.approx(direct)
        close.append((found[0] == found[1]).mean() - direct)
    assert abs(np.mean(close)) < 0.03


def test_copied_and_paraphrased_items_are_found(spark):
    rnd = random.Random(4)
    items = [sentence(rnd, 30) + ". " + sentence(rnd, 6) for _ in range(20)]
    words = items[3].split()
    changed = " ".join("other" if i in (2, 6, 10, 14, 18, 22, 25, 27) else w for i, w in enumerate(words))
    rows = [(i, sentence(rnd, 200)) for i in range(60)]
    rows += [(100, sentence(rnd, 90) + " " + items[5].upper() + " " + sentence(rnd, 90)),
             (101, sentence(rnd, 50) + " " + changed), (102, None), (103, ""), (104, " ".join(words[:12]))]
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "")], "item_id long, text string")
    docs = spark.createDataFrame(rows, DOCS)
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {(100, 5), (101, 3)}
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_items_that_many_documents_hold_are_found(spark):
    rnd = random.Random(14)
    items = [sentence(rnd, 8 + i) for i in range(20)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    mixed = lambda: " ".join(rnd.choice(items).split()[0] if rnd.random() < 0.1 else sentence(rnd, 1) for _ in range(60))
    copy = f"{mixed()} {items[9]} {mixed()}"
    rows = [(i, f"{mixed()} {items[0]} {mixed()}" if i % 3 == 0 else copy if i % 3 == 1 else mixed())
            for i in range(90)]
    found = decontaminate.find_leaks(spark.createDataFrame(rows, DOCS), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {
        (i, 9 * (i % 3)) for i in range(90) if i % 3 < 2}


def test_items_are_found_in_a_table_of_three(spark):
    rnd = random.Random(15)
    items = [sentence(rnd, 12) for _ in range(2)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    docs = spark.createDataFrame([(1, sentence(rnd, 50)), (2, f"{sentence(rnd, 50)} {items[1]}"), (3, items[0])], DOCS)
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {(2, 1), (3, 0)}


def test_latent_space_is_fitted_on_single_passages(spark):
    rnd = random.Random(17)
    words = sentence(rnd, 40).split()
    items = decontaminate.Items([(1, " ".join(words), "")])
    text = " ".join(rnd.choices(words, k=400 * decontaminate.STEP))
    read = spark.createDataFrame([(i, *map(bytearray, items.read(text))) for i in range(3)],
                                 "key long, terms binary, counts binary")
    folder = fresh_folder(spark, "passages")
    decontaminate._latent_space(read, items, folder)
    # All of the text's 400 passages, and each once although the text is there three times.
    chosen = spark.read.parquet(folder)
    assert chosen.count() == 400 and chosen.distinct().count() == chosen.count()


def test_quality_counts_and_bands(spark):
    rnd = random.Random(6)
    rows = [(i, sentence(rnd, 120), "en") for i in range(80)]
    rows += [(90, "@#% 9" * 90 + " " + " ".join(f"{i}$$" for i in range(100)), "en"), (91, None, None),
             (92, "a b c a b c\nx\nx", "en"), (93, "same words " * 60, "en")]
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, DOCS + ", lang string")).collect()}
    assert all(got[i].kept for i in range(80)) and not any(got[i].kept for i in (90, 91, 92, 93))
    assert (got[92].n_words, got[92].word_chars, got[92].n_dup_lines, got[92].n_repeat_words) == (8, 8, 1, 6)
    assert not got[90].base_failed and got[93].base_failed


def test_random_characters_of_any_script_are_told_from_text(spark):
    rnd = random.Random(26)
    words = ["".join(chr(0x4E00 + rnd.randrange(400)) for _ in range(2)) for _ in range(60)]
    texts = [" ".join(rnd.choices(words, k=150)) for _ in range(60)]
    # Made up for the test: the same text with every character moved by a random multiple of eight.
    junk = "".join(c if c == " " else chr(ord(c) + 8 * rnd.randrange(1, 2000)) for c in texts[0])
    rows = [(i, t, "zh") for i, t in enumerate([*texts, junk])]
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, DOCS + ", lang string")).collect()}
    assert all(got[i].kept for i in range(60))
    assert not got[60].base_failed and not got[60].kept


def test_kneser_ney_sums_to_one():
    grams = np.concatenate(list(quality._ngrams("the cat sat on the mat, the dog did not")))
    model = quality.KneserNey(*np.unique(grams, return_counts=True))
    for context in (int(grams[5]) // quality.CLASSES, 12345):
        every = context * quality.CLASSES + np.arange(quality.CLASSES)
        assert np.exp2(model.log2(every)).sum() == pytest.approx(1)


def test_scores_separate_held_out_texts(spark):
    rnd = random.Random(8)
    wanted, rest = sentence(rnd, 60).split(), sentence(rnd, 60).split()
    text = lambda words: " ".join(rnd.choice(words) for _ in range(80))
    rows = [(i, text(wanted if i % 2 else rest)) for i in range(100)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r.ce_difference for r in
           scoring.score_texts(docs, docs.where("doc_id % 2 = 1 AND doc_id < 50")).collect()}
    assert all((got[i] > 0) == bool(i % 2) for i in range(50, 100))  # not in the target set
    assert got[200] is None and got[201] is None


def test_scores_equal_a_model_of_all_words_from_five_on(spark):
    rnd = random.Random(16)
    common, rare = sentence(rnd, 5).split(), sentence(rnd, 9).split()
    rows = [(i, " ".join(rnd.choices(common, k=9000))) for i in range(50)]
    # Five in 450,000 words: the rare words and their pairs count all the same.
    rows += [(100 + i, " ".join(rare)) for i in range(5)] + [(200, " ".join(rare[::-1])), (201, "once")]
    docs = [(i, t.split()) for i, t in rows]
    count = lambda some, of: collections.Counter(x for _, words in some for x in of(words))
    sets = [docs, [d for d in docs if d[0] in (1, 100, 101)]]
    single = [count(s, lambda w: w) for s in sets]
    after = [count(s, lambda w: w[:-1]) for s in sets]
    pairs = [count(s, lambda w: zip(w, w[1:])) for s in sets]
    words = {w for w, n in single[0].items() if n >= 5}
    stored = {p for p, n in pairs[0].items() if n >= 5}

    def chance(k, a, b):
        n = single[k][b] if b in words else sum(v for w, v in single[k].items() if w not in words)
        alone = (n + 1) / (sum(single[k].values()) + len(words) + 1)
        if a not in words or not after[k][a]:
            return alone
        kept = {p: max(pairs[k][p] - 0.75, 0) for p in stored if p[0] == a}
        return kept.get((a, b), 0) / after[k][a] + (1 - sum(kept.values()) / after[k][a]) * alone

    table = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r.ce_difference for r in
           scoring.score_texts(table, table.where("doc_id IN (1, 100, 101)")).collect()}
    for i, text in docs[50:]:
        expected = np.mean([np.log2(chance(1, a, b) / chance(0, a, b)) for a, b in zip([None, *text], text)])
        assert got[i] == pytest.approx(expected), i


def test_word_pairs_take_little_disk(spark):
    rnd = random.Random(17)
    words = list(set(sentence(rnd, 3000).split()))
    table = spark.createDataFrame([(i, " ".join(rnd.choices(words, k=1000))) for i in range(300)], DOCS).cache()
    table.count()
    folders = list(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())

    def used():
        found = 0
        for name in (os.path.join(top, n) for f in folders for top, _, names in os.walk(f) for n in names
                     if n.startswith("shuffle_")):
            with contextlib.suppress(FileNotFoundError):  # freed meanwhile
                found += os.path.getsize(name)
        return found

    before, sizes, done = used(), [], threading.Event()

    def watch():
        while not done.wait(0.02):
            sizes.append(used())

    watcher = threading.Thread(target=watch)
    watcher.start()
    try:
        assert scoring.score_texts(table, table.where("doc_id < 9")).count() == 300
    finally:
        done.set()
        watcher.join()
        table.unpersist()
    assert max(sizes) - before < 12 * 300 * 1000  # bytes for each pair of words; nearly all pairs differ


def test_shortened_pairs_are_restored():
    rnd = np.random.default_rng(5)
    words = rnd.integers(-1 << 63, 1 << 63, 50)
    a, b = rnd.choice(words, (2, 900))
    for common in (np.sort(words[:30]), words[:0]):
        short = scoring._shortened(common, a, b)
        assert (short[1] == 0).sum() == (np.isin(a, common) & np.isin(b, common)).sum()
        assert all((x == y).all() for x, y in zip(scoring._restored(common, *short), (a, b)))


def test_licences_are_found_and_inherited(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "print(1)"), ("a/b/COPYING.txt",
            "This work is licensed under the GNU General Public License, version 3."), ("a/y.py", None),
            ("a/b/z.py", "# Licensed under the Apache License, Version 2.0."), ("q/w.py", "a license of no kind"),
            (None, "Released under the MIT License.")]
    files = spark.createDataFrame(rows, "path string, text string")
    got = {r.path: (r.license, r.found, r.directory) for r in licenses.scan_licenses(files).collect()}
    assert got == {"a/LICENSE": ("MIT", "notice", None), "a/b/c/x.py": ("GPL-3.0-only", "directory", "a/b"),
                   "a/b/COPYING.txt": ("GPL-3.0-only", "notice", None), "a/y.py": ("MIT", "directory", "a"),
                   "a/b/z.py": ("Apache-2.0", "notice", None), "q/w.py": (None, None, None), None: (None, None, None)}


def test_wrapped_notices_are_found(spark):
    gpl = ["This program is free software: you can redistribute it and/or modify",
           "it under the terms of the GNU General Public License as published by",
           "the Free Software Foundation, either version 3 of the License, or",
           "(at your option) any later version."]
    narrow = textwrap.wrap(" ".join(gpl), 36)
    rows = [("a/LICENSE", "Released under the MIT License."),
            ("a/x.py", "\n".join(["#!/usr/bin/python", "# Draws maps.", "#", *(f"# {g}" for g in gpl), "", "import os"])),
            ("a/x.c", "\n".join(["/*", *(f" * {g}" for g in narrow), " */", "int main() {}"])),
            ("a/y.py", "# Licensed under the Apache License,\n# Version 2.0.\nprint(1)"), ("a/z.py", "print(1)\nprint(2)")]
    files = spark.createDataFrame(rows, "path string, text string")
    got = {r.path: (r.license, r.found) for r in licenses.scan_licenses(files).collect()}
    assert got == {"a/LICENSE": ("MIT", "notice"), "a/x.py": ("GPL-3.0-or-later", "notice"),
                   "a/x.c": ("GPL-3.0-or-later", "notice"), "a/y.py": ("Apache-2.0", "notice"),
                   "a/z.py": ("MIT", "directory")}


def test_word_hashes_do_not_depend_on_place():
    a, b = texts.word_hashes("x yy\tzz x"), texts.word_hashes("zz\n\n x")
    assert a[0] == a[3] == b[1] and a[2] == b[0] and len(set(a.tolist())) == 3


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS + ", lang string")
    for result in (quality.judge(docs), lines.drop_repeated_lines(docs), neardup.near_duplicate_classes(docs),
                   bpe.encode_texts(docs, RANKS), scoring.score_texts(docs, docs),
                   sharding.shard_rows(docs.selectExpr("doc_id", "1L AS size"), "doc_id", "size", 4)):
        assert result.count() == 0


def test_near_duplicates_beside_a_column_named_key(spark):
    text = sentence(random.Random(1), 60)
    rows = [(1, text, "x"), (2, text + " more", "y"), (2, text + " more", "y"), (3, sentence(random.Random(2), 60), "x")]
    got = neardup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string, key string")).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1), (2, 1), (2, 1), (3, 3)]


def gnu_header(work, name, version):
    return textwrap.fill(
        f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU "
        f"{name}General Public License as published by the Free Software Foundation; either version {version} of "
        "the License, or (at your option) any later version.", 70, initial_indent=" * ", subsequent_indent=" * ")


def test_licences_with_nearly_equal_notices_are_told_apart(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided "
           "that the following conditions are met:\n\n1. Redistributions of source code must retain the notice.\n"
           "2. Redistributions in binary\n   form must reproduce the notice.\n")
    cases = {
        "GPL-2.0-or-later": gnu_header("program", "", "2"), "GPL-3.0-or-later": gnu_header("program", "", "3"),
        "LGPL-2.1-or-later": gnu_header("library", "Lesser ", "2.1"),
        "LGPL-3.0-or-later": gnu_header("library", "Lesser ", "3"),
        "AGPL-3.0-or-later": gnu_header("program", "Affero ", "3"), "BSD-2-Clause": bsd,
        "BSD-3-Clause": bsd + "3. Its name may not be used to endorse or\n   promote products.\n",
        "ISC": "// SPDX-License-Identifier: ISC", "GPL-2.0-only": "/* SPDX-License-Identifier: GPL-2.0 */",
        "MPL-2.0": "# SPDX-License-Identifier: MPL-2.0\nimport os"}
    rows = [(f"{name}/x.c", f"/*\n{text}\n */\nint main;") for name, text in cases.items()]
    rows += [("old/x.c", "// SPDX-License-Identifier: GPL-2.0+"), ("other/x.c", "// SPDX-License-Identifier: Own-1.0"),
             ("twice/x.c", rows[0][1]), ("twice/x.c", rows[0][1])]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert sorted((r.path, r.license) for r in got) == sorted(
        [(f"{name}/x.c", name) for name in cases] + [("old/x.c", "GPL-2.0-or-later")]
        + 2 * [("twice/x.c", "GPL-2.0-or-later")] + [("other/x.c", None)], key=str)
    assert licenses.scan_licenses(spark.createDataFrame([], "path string, text string")).count() == 0
