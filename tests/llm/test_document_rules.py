"""Row-wise document operators against plain Python on small invented texts."""

import collections
import re

import pytest
from pyspark.sql import functions as F

from tabforge.llm.backoff_scores import BACKOFF, backoff_scores
from tabforge.llm.curriculum import MAX_REPEATS, mix_documents, plan_curriculum
from tabforge.llm.line_cleaning import judge_documents, keep_clean_documents
from tabforge.llm.words import word_count

WORD = r"[^\x20\x09-\x0D]+"
PROSE = "The old mill stood by the river, and nobody had used it since the flood of that year.\n"
TEXTS = [
    None,
    "",
    " \t\n",
    "short",
    PROSE * 3,
    PROSE + "Another day came, with rain and a cold wind from the hills beyond the town.",
    "Home | News | Sport | Weather | Contact\n" * 8,
    "\n".join(f"{i} plain words, then some more of them." for i in range(30)),
    " ".join(f"w{i % 9}" for i in range(200)),
    "long, " * 20_000,
]
SCHEMA = "doc_id long, text string, source string, n_words string"


def measures(text):
    words = re.findall(WORD, text or "")
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if re.search(WORD, line):
            repeated += line in seen
            seen.add(line)
    windows = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = set()
    for i in range(len(words) - 7):
        if windows[tuple(words[i : i + 8])] > 1:
            covered.update(range(i, i + 8))
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, repeated, len(covered), failed


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b"][i % 3], "clashes") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def test_line_measures_equal_a_plain_count(docs):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = {r[0]: tuple(r)[1:] for r in judge_documents(docs).select("doc.doc_id", *columns).collect()}
    assert found == {i: measures(t) for i, t in enumerate(TEXTS)}


def test_cleaning_removes_bad_lines_and_keeps_clean_documents(spark):
    clean = "\n".join(f"Line {i} says a{i} new thing, as prose{i} does." for i in range(9))
    rows = [(1, clean, "a", "x"), (2, clean + "\nHome | News | Contact | Help", "a", "x"), (3, "Home | News | Help\n" * 9, "a", "x")]
    kept = {r.doc_id: r.text for r in keep_clean_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {1: clean, 2: clean}


def cleaned_lines(spark, lines):
    """The lines that stay when each is a text of its own."""
    judged = judge_documents(spark.createDataFrame([(line,) for line in lines], "text string"))
    return [r.cleaned for r in judged.select("cleaned").collect() if r.cleaned]


def test_boilerplate_and_menus_fail_in_any_case_and_language(spark):
    lines = [
        "Privacy Policy", "Terms of Use", "ALL RIGHTS RESERVED.", "Click Here", "Enable Javascript.",
        "Licensed under CC BY-NC 4.0.", "Alle Rechte vorbehalten.", "TOUS DROITS RÉSERVÉS.", "Política de Privacidad",
        "Home About Contact Login", "Startseite Über uns Kontakt Impressum", "Accueil Boutique Panier Connexion",
        "Inicio Productos Noticias Contacto",
    ]
    assert cleaned_lines(spark, lines) == []


def test_a_long_line_loses_only_its_bad_sentences(spark):
    story = " ".join(f"On day {i} the crew met word{i} at the harbour, and left again." for i in range(60))
    shouts = "What?! " + story + " Never!! Who?!"
    advert = "Buy it now!! Best price!! " * 20
    found = cleaned_lines(spark, [story + " We use cookies on this site. " + story, shouts, advert])
    assert found == [story + " " + story, shouts]


def test_headings_and_prose_are_no_boilerplate(spark):
    lines = [
        "The Road Home", "About the Author", "News from the Front", "A Short History of Public Services in Wales",
        "The rookie met a bookie at the races.", "Über uns lag der Himmel", "Sie suchte lange nach Hilfe und fand keine.",
        "Le compte de Monte-Cristo", "Il cherche de l'aide, puis rentre chez lui.", "Inicio de la guerra civil",
        "Nadie sabía nada de la cuenta, ni de las noticias.",
    ]
    assert cleaned_lines(spark, lines) == lines


def test_ordinary_sentences_of_any_script_stay(spark):
    hindi, arabic = "यह एक साधारण वाक्य है। " * 12, "هذه جملة عادية، وهي طويلة. " * 12
    clean = ["Profit rose 5%.", "It cost $20.", "AT&T cut jobs.", "# Introduction", "She likes chocolate chip cookies.",
             "He teaches JavaScript at school.", hindi.strip(), arabic.strip()]
    assert cleaned_lines(spark, clean) == clean
    bad = ["This site uses cookies.", "Please enable JavaScript.", "Home | News | Contact", "Diese Seite verwendet Cookies."]
    assert cleaned_lines(spark, bad) == []


def test_line_rules_reject_no_document_labelled_good(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("documents", "labels"))
    good = judge_documents(docs.join(labels.where("quality = 1"), "doc_id", "left_semi"))
    verdicts = good.select("kept", "base_failed").collect()
    assert verdicts and all(r.kept or r.base_failed for r in verdicts)


def test_mix_meets_every_target_and_repeats_no_document_too_often(docs):
    plan = plan_curriculum(docs).select("doc.source", "size", "source_size", "target", "taken").collect()
    assert len(plan) == len(TEXTS)
    assert all(0 <= r.taken <= MAX_REPEATS * r.size for r in plan)
    taken, target = collections.Counter(), {}
    for r in plan:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r.size for r in plan))
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    words = mixed.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("n")).collect()
    assert {r.source: r.n for r in words} == {s: n for s, n in taken.items() if n}


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert judge_documents(none).count() == 0
    assert mix_documents(none).count() == 0
    assert backoff_scores(none).count() == 0


def test_backoff_scores_equal_a_direct_computation(spark):
    import math

    texts = [(1, "a b a b c"), (2, "a b d"), (3, None), (4, "x"), (5, "a b a b c"), (6, "")]
    pairs, holders = collections.Counter(), collections.defaultdict(set)
    firsts, singles = collections.Counter(), collections.Counter()
    for i, text in texts:
        words = (text or "").split()
        for a, b in zip([None, *words], words):
            pairs[a, b] += 1
            holders[a, b].add(i)
            firsts[a] += 1
            singles[b] += 1
    found = {r.doc_id: r for r in backoff_scores(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    for i, text in texts:
        words = (text or "").split()
        parts = [
            pairs[a, b] / firsts[a] if len(holders[a, b]) > 1 else BACKOFF * singles[b] / sum(singles.values())
            for a, b in zip([None, *words], words)
        ]
        assert found[i].n_words == len(words)
        assert found[i].score == (pytest.approx(sum(map(math.log10, parts)) / len(parts)) if parts else None)
