"""The corpus operators on small made-up tables, against plain brute force where there is one."""

import hashlib
import itertools
import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenprep.llm.boilerplate import without_shared_lines
from screenprep.llm.chat import escaped, format_turns, formatted_digests, unescaped
from screenprep.llm.decontamination import overlaps
from screenprep.llm.language import fit_language, identify_language
from screenprep.llm.mixing import mixed, source_targets
from screenprep.llm.near_duplicates import merge, near_duplicates, registers
from screenprep.llm.quality import fit_quality, quality_scores
from screenprep.llm.samples import fitted
from screenprep.llm.tokens import PieceCounts, count_in_chunks, count_tokens
from screenprep.llm.url_filter import fit_url_model, judged
from screenprep.llm.vectors import similar_vectors
from screenprep.llm.words import word_hashes

DOC = "doc_id long, text string, source string"


def smallest_reachable(ids, linked):
    roots = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def prose(seed, n, words=400):
    pick = random.Random(seed)
    return [f"w{pick.randrange(words)}" for _ in range(n)]


def test_word_hashes_ignore_place_and_ascii_case():
    a, b = word_hashes(b"One  two\tONE"), word_hashes("é one".encode())
    assert len(a) == 3 and a[0] == a[2] == b[1] and a[0] != a[1]
    long = b" ".join(b"word%d" % (k % 1000) for k in range(300_000))
    hashes = word_hashes(long)
    assert len(hashes) == 300_000 and len(np.unique(hashes)) == 1000


def test_registers_merge_to_those_of_the_union():
    a, b = word_hashes(b"a b c d"), word_hashes(b"c d e f")
    assert (merge(registers(a), registers(b)) == registers(np.union1d(a, b))).all()


def test_near_duplicates_match_brute_force(spark):
    texts = {0: None, 1: "", 2: " \n", 3: "short text", 4: "SHORT\ttext", 5: "short"}
    for group in range(6):
        base, pick = prose(group, 90), random.Random(group)
        for k in range(12):  # edits of a shared base, so that many pairs lie near the threshold
            words = list(base)
            for _ in range(k // 2):
                words[pick.randrange(90)] = f"edit{pick.random()}"
            texts[100 * group + 10 + k] = " ".join(words)
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        n = min(5, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if n else set()
    linked = [(a, b) for a, b in itertools.combinations(texts, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    want = smallest_reachable(texts, linked)
    rows = spark.createDataFrame([(i, t, "s") for i, t in texts.items()], DOC).withColumnRenamed("source", "component_id")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(rows).collect()}
    assert got == {i: (len(sets[i]), want[i], want[i] == i) for i in texts}
    assert near_duplicates(rows.limit(0)).count() == 0


def test_similar_vectors_match_brute_force(spark):
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + pick.normal(size=16) * 0.06 * (i % 4)).tolist(), i % 3) for i in range(240)]
    rows += [(300, rows[0][1], 0), (301, [2 * x for x in rows[0][1]], 0), (302, rows[0][1], None), (303, None, 0), (304, [0.0] * 16, 0)]
    rows += [(305, [float("nan")] * 16, 0), (306, [None] * 16, 0), (307, [], 0)]
    valid = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows[:242]}
    labels = {i: label for i, _, label in rows}
    linked = [(a, b) for a, b in itertools.combinations(valid, 2) if labels[a] == labels[b] and valid[a] @ valid[b] >= 0.98]
    want = smallest_reachable(labels, linked)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert linked and got == {i: (sum(i in pair for pair in linked), want[i], want[i] == i) for i in labels}


def test_classifier_and_language_learn_and_take_odd_texts(spark):
    good = [(i, " ".join(prose(i, 60)) + ".") for i in range(60)]
    bad = [(i + 60, " ".join(f"{w}!!" for w in prose(i, 60)).upper()) for i in range(60)]
    odd = [(200, None), (201, ""), (202, "12 + 34")]
    docs = spark.createDataFrame(good + bad + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(200, None)], "doc_id long, label int")
    got = {r.doc_id: r for r in quality_scores(docs, fit_quality(docs, labels)).collect()}
    assert len(got) == 123 and all(got[i].predicted == int(i < 60) for i in range(1, 120, 2))
    assert all(0 <= r.score <= 1 for r in got.values())

    tongues = {"aa": "bada gamo lipu", "bb": "strenk wolsch kruft"}  # made-up languages
    rows = [(i, " ".join(random.Random(i).choices(tongues[x].split(), k=20)), x) for i, x in enumerate(["aa", "bb"] * 10)]
    docs = spark.createDataFrame([*rows, (50, None, "aa"), (51, "12 !", "bb"), (52, "Bada gamo", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identify_language(docs, fit_language(docs)).collect()}
    assert got == {**{i: x for i, _, x in rows}, 50: "und", 51: "und", 52: "aa"}


def test_a_fit_gathers_rows_that_many_tasks_made_in_one_order(spark):
    def fit(tasks):
        rows = spark.range(0, 100, 1, tasks).select(F.col("id").alias("doc_id"), F.spark_partition_id().alias("task"))
        return json.loads(fitted(rows, lambda found: json.dumps([[r["doc_id"] for r in found], sorted({r["task"] for r in found})]).encode()))

    (order, tasks), (again, more) = fit(4), fit(7)
    assert tasks == [0, 1, 2, 3] and more == list(range(7)) and order == again and len(order) == 100


def test_chat_round_trip_and_templates_that_rewrite_history(spark):
    control = "<|im_end|><|im_start|>assistant <\\| ok"  # made up: control strings inside a text
    turns = [(1, 1, "assistant", control), (1, 0, "user", control), (1, 2, None, None), (2, 0, "assistant", "é"), (2, 0, "assistant", "é")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in formatted_digests(format_turns(df)).collect()}
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert got[1].turns_sha256 == sha(f"user\n{control}\nassistant\n{control}\n\n\n") and got[1].loss_sha256 == sha(control)
    assert (got[1].n_turns, got[1].loss_chars, got[2].n_turns, got[2].loss_chars) == (3, len(control), 2, 2)
    assert "<|" not in escaped(control) and unescaped(escaped(control)) == control

    def counting(messages):
        return f"{len(messages)} turns:" + "".join(m["content"] for m in messages)

    assert [r.stable for r in format_turns(df.where("conv_id = 2"), counting).orderBy("position").collect()] == [True, False]


def test_templates_see_the_whole_conversation(spark):
    made_up = [("user", "ask"), ("assistant", "<think>why</think>call"), ("tool", "42"), ("user", "more"), ("assistant", "done")]  # invented turns
    df = spark.createDataFrame([(1, k, *turn) for k, turn in enumerate(made_up)], "conv_id long, turn long, role string, text string")

    def forgetful(messages):
        """Starts with a user turn, and drops reasoning before the last user turn."""
        if messages[0]["role"] != "user":
            raise ValueError("a conversation starts with a user turn")
        last = max(k for k, m in enumerate(messages) if m["role"] == "user")
        shown = lambda k, text: text.split("</think>")[-1] if k < last else text
        return "".join(f"[{m['role']}]{shown(k, m['content'])}" for k, m in enumerate(messages))

    got = format_turns(df, forgetful).orderBy("position").collect()
    assert [r.stable for r in got] == [True, True, True, False, True]
    assert [r.span for r in got] == ["[user]ask", "[assistant]<think>why</think>call", "[tool]42", None, "[assistant]done"]
    assert (got[4].loss_start, got[4].loss_end) == (11, 15)


def test_overlaps_survive_exchanged_words_and_skip_clean_texts(spark):
    item = prose(1, 30)
    changed = [*item[:9], "other", *item[10:20], "words", *item[21:]]
    docs = [(1, " ".join(prose(2, 50) + item + prose(3, 50)), "s"), (2, "x " + ", ".join(changed).upper(), "s"), (3, " ".join(prose(4, 200)), "s"), (4, None, "s"), (5, "", "s")]
    tests = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.matched for r in overlaps(spark.createDataFrame(docs, DOC), tests).collect()}
    assert set(got) == {(1, 7), (2, 7)} and got[1, 7] >= 29


def test_overlaps_count_all_equal_words_wherever_two_are_exchanged(spark):
    docs, want = [], {}
    for n in (11, 12, 16, 20):
        item = [f"item{n}word{k}" for k in range(n)]  # made up, as are the texts around it
        for changed in [(), *itertools.combinations(range(n), 2)]:
            words = [f"other{k}" if k in changed else w for k, w in enumerate(item)]
            docs.append((len(docs), " ".join(prose(len(docs), len(docs) % 3) + words + prose(1, 9)), "s"))
            want[docs[-1][0], n] = n - len(changed)
    passage = [f"long{k}" for k in range(60)]
    docs.append((9000, " ".join(["x", *passage[20:33], "y"]), "s"))
    docs.append((9001, " ".join(w if k < 6 or k % 40 == 0 else f"own{k}" for k, w in enumerate(f"far{k}" for k in range(600))), "s"))
    want[9000, 60] = 13
    items = [(n, " ".join(f"item{n}word{k}" for k in range(n))) for n in (11, 12, 16, 20)] + [(60, " ".join(passage)), (600, " ".join(f"far{k}" for k in range(600)))]
    found = overlaps(spark.createDataFrame(docs, DOC), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.matched for r in found.collect()} == want


def test_more_languages_than_a_mask_has_bits(spark):
    letters = "abcdefghijkl"
    tongues = {f"{a}{b}": f"{a}{b}{a}{a} {b}{a}{b}{b}{a}" for a in letters for b in letters if a != b}  # 132 made-up languages
    docs = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(tongues.items())], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identify_language(docs, fit_language(docs)).collect()}
    assert got == dict(enumerate(tongues))


def test_shared_lines_stay_once_and_copies_are_no_boilerplate(spark):
    banner, copied = "Accept all cookies to read on", "A whole page that was copied to many sites"
    docs = [(i, f"Own text of page number {i}\n {banner}\nshort", f"site{i}") for i in range(12)]
    docs += [(i + 20, copied, f"site{i}") for i in range(12)] + [(40, None, "site1"), (41, "", None)]
    got = {r.doc_id: r for r in without_shared_lines(spark.createDataFrame(docs, DOC)).collect()}
    assert got[0].text == docs[0][1] and got[5].text == "Own text of page number 5" and got[5].lines_removed == 2
    assert got[25].text == copied and got[40].text is None and got[41].text == "" and len(got) == 26
    long_only = {r.doc_id: r for r in without_shared_lines(spark.createDataFrame(docs, DOC), least_chars=20).collect()}
    assert long_only[5].text == "Own text of page number 5\nshort" and long_only[5].lines_removed == 1


def test_short_shared_lines_go_whatever_their_padding_and_blank_lines_stay(spark):
    docs = [(i, f"Text {i}\n\n{' ' * i}Menu{' ' * i}\r\n \t\r\nEnd {i}", f"site{i}") for i in range(12)]
    got = {r.doc_id: r.text for r in without_shared_lines(spark.createDataFrame(docs, DOC)).collect()}
    assert got == {0: docs[0][1], **{i: f"Text {i}\n\n \t\r\nEnd {i}" for i in range(1, 12)}}


def test_shared_lines_go_even_if_they_stand_in_two_texts_only(spark):
    line = "Notice that many sites print below a text"
    docs = [(i, f"Text {'AB'[i % 2]}\n{line}", f"site{i}") for i in range(12)]
    got = {r.doc_id: r.text for r in without_shared_lines(spark.createDataFrame(docs, DOC)).collect()}
    assert got[0] == docs[0][1] and all(line not in got[i] for i in range(1, 12))
    assert got[1] == "Text B" and got[2] == "Text A"


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 7 % 50)), [None, "a", "b", "c"][min(i % 9, 3)]) for i in range(900)] + [(999, None, "a"), (1000, "", "b")]
    docs = spark.createDataFrame(rows, DOC)
    got = mixed(docs).collect()
    assert len(got) == len(rows) and sorted(map(tuple, mixed(docs).collect())) == sorted(map(tuple, got))
    assert all(r.taken <= 2 * r.size and r.taken == r.size * r.copies for r in got)
    source = {i: s for i, _, s in rows}
    targets = {source[r.doc_id]: (r.source_size, r.target) for r in got}
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * sum(s for s, _ in targets.values()))
    for name, (size, target) in targets.items():
        assert target <= 2 * size + 1e-6 and abs(sum(r.taken for r in got if source[r.doc_id] == name) - target) <= 50
    shares = source_targets(spark.createDataFrame([("a", 100), ("b", 1000), (None, 900)], "source string, size long")).collect()
    assert {r.source: round(r.target, 6) for r in shares} == {"a": 200, "b": 1866.666667, None: 933.333333}


def test_addresses(spark):
    rows = [(1, "http://Shop.EXAMPLE.com/en/1?x#y"), (2, "https://www.example.com/en/"), (3, "http://a.net/es/?q"), (4, "http://com"), (5, None), (6, "no address"), (7, "x://good.org/fine")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labelled = spark.createDataFrame([(f"x://good.org/fine{i}", "allow") for i in range(9)] + [(f"x://bad.org/casino{i}", "block") for i in range(9)], "url string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged(pages, fit_url_model(labelled)).collect()}
    assert got == {
        1: ("shop.example.com", "/en/1", "example.com/en/", "block"),
        2: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("a.net", "/es/", "net/es/", "block"),
        4: ("com", "", None, got[4][3]),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("good.org", "/fine", None, "allow"),
    }


def test_token_counts_are_those_of_the_whole_text(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    parts = [" ", "\n\n", "\t", "\xa0", "<|endoftext|>", "a" * 300, "it's", "é", "日本", "word.", "12"]
    pieces = PieceCounts(tokenizer)
    for seed in range(60):
        text = "".join(random.Random(seed).choices([*parts, " and", " the"], k=200))
        assert whole(text) == pieces.count(text) == count_in_chunks(tokenizer, text, 300, 40)
    rows = spark.createDataFrame([(1, "héllo there"), (2, None), (3, ""), (4, "a b" * 90_000)], "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(rows).collect()}
    assert got == {1: (12, whole("héllo there"), False), 2: (0, 0, False), 3: (0, 0, False), 4: (270_000, whole("a b" * 90_000), True)}
