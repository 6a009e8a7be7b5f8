"""Line-first quality rules, entirely in Spark expressions.

Every line of a text is judged by itself: lines that are menus, runs of
symbols, shouting, unpunctuated word lists or legal and navigation boilerplate
fail and are removed.  A document is then rejected when too much of its text
went with them, or when the whole-document rules (too few words, too much
repeated text) already fail.  No rule needs other rows, so nothing shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.words import words
from tabforge.sources.tables import read_table

SYMBOLS = "#*$%&|<>"

# Legal notices and page furniture in English, German, French and Spanish, as regular expressions.
BOILERPLATE = (
    "all rights reserved",
    "licen[sc]ed under",
    "released under the",
    "privacy polic(?:y|ies)",
    "terms (?:of|and) (?:use|services?|conditions)",
    "(?:uses?|accept|allow|enable|store) (?:[a-z]+ )?cookies",
    "cookie (?:policy|settings|preferences|notice|consent)",
    "(?:enable|activate|requires?|turn on) javascript",
    "javascript (?:is|must be|has been) (?:disabled|enabled|required|turned off)",
    "click here",
    "subscribe to",
    "sign up for",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "(?:verwende[nt]|nutz(?:t|en)|akzeptieren sie) (?:[a-zäöü]+ )?cookies",
    "javascript (?:aktivieren|ist deaktiviert)",
    "lizenziert unter",
    "veröffentlicht unter der",
    "datenschutz(?:erklärung|richtlinien?|bestimmungen)",
    "nutzungsbedingungen",
    "klicken sie hier",
    "hier klicken",
    "newsletter abonnieren",
    "abonnieren sie",
    "tous droits réservés",
    "(?:utilis(?:e|ons|ent)|accepte[rz]) (?:des |les |nos )?cookies",
    "activer javascript",
    "sous (?:la )?licence",
    "politique de confidentialité",
    "conditions (?:générales )?d['’]utilisation",
    "cliquez ici",
    "abonnez-vous",
    "inscrivez-vous",
    "todos los derechos reservados",
    "(?:usa(?:mos)?|utiliza(?:mos)?|acept[ae]r?) (?:las )?cookies",
    "activ(?:ar|e) javascript",
    "bajo (?:la |una )?licencia",
    "política de privacidad",
    "(?:términos|condiciones) (?:de|del) (?:uso|servicio)",
    "ha(?:z|ga) clic aquí",
    "suscríb(?:ete|ase) a",
)

# Entries of site menus in the same languages.
MENU_ENTRIES = (
    "home|about(?: us)?|contact(?: us)?|log ?(?:in|out)|sign ?(?:in|up|out)|register|search|menu|help|faq|site ?map",
    "news|blog|shop|cart|checkout|(?:my )?account|products|services|support|careers|privacy|terms|downloads?|gallery",
    "startseite|über uns|kontakt|anmelden|abmelden|registrieren|suche|menü|hilfe|warenkorb|(?:mein )?konto|produkte",
    "leistungen|impressum|datenschutz|agb|aktuelles|nachrichten|karriere",
    "accueil|à propos|connexion|déconnexion|inscription|recherche|aide|panier|(?:mon )?compte|produits|boutique",
    "actualités|mentions légales|plan du site|confidentialité",
    "inicio|acerca de|quiénes somos|nosotros|contacto|(?:iniciar|cerrar) sesión|registrarse|buscar|ayuda|carrito",
    "(?:mi )?cuenta|productos|servicios|noticias|tienda|aviso legal|privacidad",
)

# What a sentence holds in any script: Latin, Greek, Arabic, Indic and East Asian marks.
SENTENCE_MARKS = ".,;:!?…·؟،؛۔।॥。，、！？；："

SENTENCE_START = "(?<=[.!?…][\"'”»)]?[ \\t])|(?<=[。！？])"

WINDOW = 8


@dataclass(frozen=True)
class LineRules:
    """Limits of the line and document rules.

    max_symbol_share: symbols among a line's characters; menus such as
    ``Home | News | Contact`` and words with symbol tails exceed it.
    min_symbols: fewer symbols are ordinary in any line, as in ``It cost $20.``
    unpunctuated_words: a line of more words must hold a punctuation mark.
    min_menu_entries: a line without punctuation that is mostly menu entries, and
    has this many, is a menu.
    max_shouts: doubled exclamation or question marks allowed in a line.
    flaw_chars: a listed phrase or a doubled mark speaks for this many characters.
    Longer lines fail only with more of them, and lose just the sentences that
    hold a phrase.
    max_lost_percent: a document may lose this share of its word characters.
    min_words, max_repeat_percent: limits for the whole document.
    """

    max_symbol_share: float = 0.05
    min_symbols: int = 2
    unpunctuated_words: int = 40
    min_menu_entries: int = 3
    max_shouts: int = 2
    flaw_chars: int = 200
    max_lost_percent: int = 50
    min_words: int = 20
    max_repeat_percent: int = 30


def _length_without(text: Column, pattern: str) -> Column:
    return F.char_length(F.regexp_replace(text, pattern, ""))


def _whole(phrases: tuple[str, ...]) -> str:
    """A pattern for any of the phrases in any case, not as a part of longer words."""
    return f"(?iu)(?<![\\p{{L}}\\p{{N}}])(?:{'|'.join(phrases)})(?![\\p{{L}}\\p{{N}}])"


def _is_menu(line: Column, rules: LineRules) -> Column:
    entry = _whole(MENU_ENTRIES)
    mostly = 2 * _length_without(line, entry) < F.char_length(line)
    return mostly & (F.regexp_count(line, F.lit(entry)) >= rules.min_menu_entries)


def _is_full_of(text: Column, flaw: str, rules: LineRules) -> Column:
    return rules.flaw_chars * F.regexp_count(text, F.lit(flaw)) >= F.greatest(F.char_length(text), F.lit(1))


def _line_fails(line: Column, rules: LineRules) -> Column:
    symbols = _length_without(line, "[^#*$%&|<>]+")
    too_long = F.size(F.split(line, " ")) > rules.unpunctuated_words
    return (
        (line.rlike(f"^[^{SENTENCE_MARKS}]*+$") & (too_long | _is_menu(line, rules)))
        | (line.rlike(f"(?:[!?]{{2}}[^!?]*+){{{rules.max_shouts + 1}}}") & _is_full_of(line, "[!?]{2}", rules))
        | ((symbols >= rules.min_symbols) & (symbols > rules.max_symbol_share * F.char_length(line)))
    )


def _judge_line(line: Column, rules: LineRules) -> Column:
    """The line's parts, each with whether it fails: the whole line, or its sentences where it is long."""
    phrase = _whole(BOILERPLATE)

    def part(text: Column, fails: Column) -> Column:
        return F.struct(text.alias("text"), fails.alias("fails"))

    sentences = F.when(F.char_length(line) > rules.flaw_chars, F.split(line, SENTENCE_START)).otherwise(F.array(line))
    return (
        F.when(_line_fails(line, rules), F.array(part(line, F.lit(True))))
        .when(~line.rlike(phrase), F.array(part(line, F.lit(False))))
        .otherwise(F.transform(sentences, lambda s: part(s, _is_full_of(s, phrase, rules))))
    )


def _wider_windows(df: DataFrame, width: int) -> DataFrame:
    """Turn hashes of all windows of ``width`` words into those of twice the width."""
    joined = F.transform("windows", lambda h, i: F.xxhash64(h, F.get("windows", i + width)))
    n_windows = F.greatest(F.col("n_words") - (2 * width - 1), F.lit(0)).cast("int")
    return df.withColumn("windows", F.slice(joined, 1, n_windows))


def _has_repeats(array: str) -> Column:
    return F.size(F.array_distinct(array)) < F.size(array)


def judge_documents(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """Judge and clean every document.

    Returns one row per input row with the input row in the struct ``doc``,
    whatever its columns are called, and:

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line), ``n_repeat_words`` (words in windows of
    eight words that occur twice or more), ``base_failed``, ``cleaned`` (the
    text without its failed lines and sentences), ``lost_chars`` (word characters lost with
    them) and ``kept``.  A NULL or empty text has no words and is not kept.
    """
    source = F.coalesce(F.col("doc")[text], F.lit(""))
    split_up = (
        docs.select(F.struct("*").alias("doc"))
        .select("doc", source.alias("source"))
        .select(
            "doc",
            words(F.col("source")).alias("words"),
            F.split("source", "\n").alias("lines"),
            _length_without(F.col("source"), f"[^{SYMBOLS}]+").cast("long").alias("n_symbols"),
        )
    )
    fours = split_up.select(
        "doc",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.slice(
            F.transform("words", lambda w, i: F.xxhash64(w, *(F.get("words", i + k) for k in (1, 2, 3)))),
            1,
            F.greatest(F.size("words") - 3, F.lit(0)),
        ).alias("windows"),
        F.transform("lines", lambda line: _judge_line(line, rules)).alias("lines"),
        F.filter("lines", lambda line: line.rlike("[^ \\t-\\r]")).alias("worded"),
    )
    # A text that repeats eight words repeats four; few clean texts do, and only those go on.
    fours = fours.withColumn("windows", F.when(_has_repeats("windows"), F.col("windows")))
    windows = _wider_windows(fours, 4)
    # Only texts with a repeated window pay for finding where the repeats lie.
    ordered = windows.withColumn(
        "windows",
        F.when(
            _has_repeats("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    repeated = ordered.withColumn(
        "windows",
        F.sort_array(
            F.transform(
                F.filter(
                    "windows",
                    lambda w, i: F.coalesce(w["h"] == F.get("windows", i - 1)["h"], F.lit(False))
                    | F.coalesce(w["h"] == F.get("windows", i + 1)["h"], F.lit(False)),
                ),
                lambda w: w["i"],
            )
        ),
    )
    covered = F.aggregate(
        F.transform(
            "windows", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("windows", i + 1) - p, F.lit(WINDOW)))
        ),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    failed_parts = F.transform(F.filter(F.flatten("lines"), lambda x: x["fails"]), lambda x: x["text"])
    passed_lines = F.transform(
        F.filter("lines", lambda parts: F.exists(parts, lambda x: ~x["fails"])),
        lambda parts: F.array_join(F.transform(F.filter(parts, lambda x: ~x["fails"]), lambda x: x["text"]), ""),
    )
    measured = repeated.select(
        "doc",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array_join(passed_lines, "\n").alias("cleaned"),
        _length_without(F.array_join(failed_parts, " "), "[ \\t-\\r]+").cast("long").alias("lost_chars"),
    )
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    loses_too_much = 100 * F.col("lost_chars") > rules.max_lost_percent * F.col("word_chars")
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~loses_too_much)


def keep_clean_documents(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """The kept documents with their failed lines removed, in the input's columns.

    A column ``n_chars`` is brought up to date with the cleaned text.
    """
    replaced = {text: F.col("cleaned"), "n_chars": F.char_length("cleaned").cast("long")}
    row = F.struct(*(replaced.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))
    # Exploding a NULL leaves no row.  Spark would move a plain filter below the
    # measures and compute them all a second time inside it.
    return judge_documents(docs, text, rules).select(F.explode(F.when(F.col("kept"), F.array(row))).alias("row")).select("row.*")


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents survive line-first cleaning, with the measures behind the verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_documents(docs).select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_chars",
    )
