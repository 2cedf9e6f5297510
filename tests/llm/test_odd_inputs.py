"""Empty tables, very long texts, clashing columns and short texts, for operators that once failed on them."""

import time

import pytest

from screenprep.llm.boilerplate import without_shared_lines
from screenprep.llm.decontamination import overlaps
from screenprep.llm.language import fit_language, identify_language
from screenprep.llm.quality import fit_quality, quality_scores

DOC = "doc_id long, text string, source string, lang string"


def test_models_of_no_texts(spark):
    none = spark.createDataFrame([], DOC)
    some = spark.createDataFrame([(1, "a text", "s", None), (2, None, "s", None)], DOC)
    labels = spark.createDataFrame([], "doc_id long, label int")
    for docs in (none, some):
        n = docs.count()
        assert [r.score for r in quality_scores(docs, fit_quality(docs, labels)).collect()] == [0.5] * n
        assert [(r.lang_pred, r.score) for r in identify_language(docs, fit_language(docs)).collect()] == [("und", 0.0)] * n


def test_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "ein haus", "s", "de"), (2, "10² ½", "s", None), (3, "haus²", "s", None)], DOC)
    assert {r.doc_id: r.lang_pred for r in identify_language(docs, fit_language(docs)).collect()} == {1: "de", 2: "und", 3: "de"}


@pytest.mark.parametrize("least", [1, 4])
def test_short_benchmark_texts_are_found_word_for_word(spark, least):
    items = {n: " ".join(f"item{n}word{k}" for k in range(n)) for n in range(1, 12)}
    docs = [(n, f"before, {text.upper()}! after", "s", None) for n, text in items.items()]
    docs += [(100 + n, text.replace(f"word{n // 2}", "other") + " x" * 20, "s", None) for n, text in items.items() if n < 11] + [(200, items[3], "s", None)]
    found = overlaps(spark.createDataFrame(docs, DOC), spark.createDataFrame([(0, None), (0, ""), *items.items()], "item_id long, text string"), least_words=least)
    want = {(n, n, n, n) for n in items if n >= least} | ({(200, 3, 3, 3)} if least < 4 else set())
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_lines_go_again_from_a_table_that_has_lost_some(spark):
    docs = [(k, f"shared line\nown {k}", f"site{k}", None, 7, 8) for k in range(12)]
    table = spark.createDataFrame(docs, DOC + ", gone int, id int")
    once = without_shared_lines(table)
    assert once.columns == [*table.columns, "lines_removed"]
    rows = without_shared_lines(once).orderBy("doc_id").collect()
    assert [(r.text, r.lines_removed, r.gone, r.id) for r in rows] == [("shared line\nown 0" if k == 0 else f"own {k}", 0, 7, 8) for k in range(12)]


def test_a_document_of_many_shared_lines_takes_time_in_proportion(spark):
    times = []
    for n in (20_000, 160_000):
        docs = [(k, f"shared line\nown {k}", f"site{k}", None) for k in range(12)] + [(99, "shared line\n" * n + "end", "site0", None)]
        start = time.perf_counter()
        rows = {r.doc_id: r for r in without_shared_lines(spark.createDataFrame(docs, DOC)).collect()}
        times.append(time.perf_counter() - start)
        assert (rows[99].text, rows[99].lines_removed) == ("end", n)
    assert times[1] < 8 * times[0] + 5
