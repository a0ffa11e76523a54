"""License scans: which licences a text names, and how freely they let it be used.

An Aho-Corasick automaton finds notice phrases and identifier tags in one pass over the words.
The expression after a tag is read by a shunting-yard parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.staging import table, text_of

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notices, by the words that they are known by.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "released into the public domain": "public-domain",
    "cc0 1 0 universal": "cc0",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by 4 0": "cc-by",
    "creative commons attribution": "cc-by",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
#: How freely a licence lets a text be used, by the start of its name; the longest start counts.
FREEDOM = {
    "0bsd": 1.0, "agpl": 0.4, "apache": 0.9, "bsd": 0.9, "cc-by": 0.8, "cc-by-nc": 0.2,
    "cc-by-nd": 0.3, "cc-by-sa": 0.6, "cc0": 1.0, "epl": 0.6, "gpl": 0.4, "isc": 0.9, "lgpl": 0.6,
    "mit": 0.9, "mpl": 0.6, "proprietary": 0.0, "public-domain": 1.0, "unlicense": 1.0,
}
UNKNOWN = 0.5

#: A-Z in lower case; 0-9, a-z and all bytes of other characters as they are; the rest are gaps.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122
                   else 32 for b in range(256))
TAG_LINE = re.compile(r"spdx-license-identifier:([^\r\n]*)", re.IGNORECASE)
TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
BINDING = {"or": 1, "and": 2, "with": 3}


def postfix(expression: str) -> list[str]:
    """A licence expression in postfix order, by the shunting-yard method: ``with`` binds more
    tightly than ``and``, that more than ``or``. Reading stops where the expression ends."""
    out: list[str] = []
    waiting: list[str] = []
    operand = True
    for token in TOKEN.findall(expression):
        word = token.lower()
        if operand and word == "(":
            waiting.append(word)
        elif operand and word not in BINDING and word != ")":
            out.append(word)
            operand = False
        elif not operand and word in BINDING:
            while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= BINDING[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand = True
        elif not operand and word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
        else:
            break
    if operand and waiting and waiting[-1] != "(":
        waiting.pop()
    return out + [w for w in reversed(waiting) if w != "("]


def freedom(licence: str) -> float:
    known = [k for k in FREEDOM if licence.startswith(k)]
    return FREEDOM[max(known, key=len)] if known else UNKNOWN


def evaluate(expression: str) -> tuple[list[str], float | None]:
    """The licences that an expression names, and how freely it lets the text be used: with
    ``or`` the freer side may be chosen, with ``and`` both hold, an exception after ``with``
    leaves its licence as it is. (``None`` for an expression without licences.)"""
    names: list[str] = []
    values: list[tuple[float, str]] = []
    for item in postfix(expression):
        if item not in BINDING:
            values.append((freedom(item), item))
        elif len(values) > 1:
            right, left = values.pop(), values.pop()
            if item == "with":
                values.append(left)
            else:
                names += [v[1] for v in (left, right) if v[1]]
                values.append(((max if item == "or" else min)(left[0], right[0]), ""))
    names += [v[1] for v in values if v[1]]
    return names, min((v[0] for v in values), default=None)


def automaton(phrases: Mapping[str, str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*phrases, TAG]:
        key = f" {phrase} ".encode().decode("latin-1")
        found.add_word(key, (phrase, len(key)))
    found.make_automaton()
    return found


def scan_text(text: str, finder: ahocorasick.Automaton,
              phrases: Mapping[str, str]) -> tuple[int, list[dict], list[str], float]:
    """Number of words, the phrases found (``phrase``, ``label``, ``word``), the licences of tag
    expressions, and the least freedom of all that is found (0 if nothing is)."""
    words = text.encode("utf-8", "replace").translate(WORD_BYTES).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    places, tagged, free = [], [], []
    tag = False
    at = count = 0
    for start, phrase in sorted((end - length + 1, phrase) for end, (phrase, length) in finder.iter(line)):
        count += line.count(" ", at, start)
        at = start
        if phrase == TAG:
            tag = True
        else:
            places.append({"phrase": phrase, "label": phrases[phrase], "word": count})
            free.append(freedom(phrases[phrase]))
    for expression in TAG_LINE.findall(text) if tag else ():
        names, value = evaluate(expression)
        tagged += names
        if value is not None:
            free.append(value)
    return len(words), places, tagged, min(free, default=0.0)


SCANNED = ("n_words bigint, places array<struct<phrase:string,label:string,word:bigint>>, "
           "tagged array<string>, freedom double")


def scan(docs: DataFrame, phrases: Mapping[str, str] | None = None) -> DataFrame:
    """``doc_id`` of every row with ``n_words``, the ``places`` where phrases begin (in words from
    0, in the order of the text), the licences ``tagged`` by identifiers, and the ``freedom`` that
    all of them leave, from 0 to 1; 0 where nothing is found, as a text without a licence is not
    free. A NULL text is empty. ``phrases`` maps phrases to labels.
    """
    phrases = dict(phrases or {**NOTICES, **PHRASES})
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = automaton(phrases)
        for batch in batches:
            found = [scan_text(t.as_py(), finder, phrases) for t in batch.column("text")]
            place = pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([f[0] for f in found], pa.int64()),
                pa.array([f[1] for f in found], pa.list_(place)),
                pa.array([f[2] for f in found], pa.list_(pa.string())),
                pa.array([f[3] for f in found], pa.float64())],
                ["doc_id", "n_words", "places", "tagged", "freedom"])

    return docs.select("doc_id", text_of().alias("text")).mapInArrow(run, f"doc_id {kind}, {SCANNED}")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences named in every document: places and labels of the three main notices, labels
    of all that is found, and how freely the document may be used."""
    found = scan(table(spark, sf_dir, "documents"))
    main = F.filter("places", lambda p: p["phrase"].isin(list(PHRASES)))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.withColumn("main", main).select(
        "doc_id", "n_words", F.size("main").cast("long").alias("n_base"),
        F.array_min("main.word").alias("first_word"), F.array_max("main.word").alias("last_word"),
        joined(F.col("main.label")).alias("base_labels"),
        joined(F.concat("places.label", "tagged")).alias("labels"),
        F.col("freedom").alias("score"))
