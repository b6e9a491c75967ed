"""Recognise licences by the order of their sentences.

Sentences are normalised and looked up among those of known notices.  What a text
leaves is a short row of sentence numbers, in which each licence's own sequence is
searched, the longest first.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.llm.licence_texts import (HOLDER, LINES, MENTIONS, NAMES, NO_ENDORSEMENT, NOTICES, REMARKS,
                                         SENTENCES)
from tablefit.llm.text import read_table

#: A stretch between sentence ends and line ends.
STRETCH = re.compile(r"[^\n.;:!?]+(?:[.;:!?](?!\s|$)[^\n.;:!?]*)*")
#: The same, cut also where a remark may start: at commas, brackets and dashes.
PIECE = re.compile(r"(?:[^\n.;:!?,(\s]|[.;:!?](?!\s|$)|[^\S\n](?![-\u2013\u2014]+\s))+")
#: Addresses, and whatever isn't part of a word or a version number.
NOT_WORD = re.compile(r"https?://\S+|[^a-z0-9.+-]+|[.+-]+(?![a-z0-9])|(?<![a-z0-9])[.+-]+")
#: Where a sentence ends in the tree of their words; no word is empty.
END = ""
#: Any word of a holder's name in that tree.
ANY = "*"
IDENTIFIER = r"(?:DocumentRef-[\w.-]+:)?[A-Za-z0-9](?:[\w.+-]*[\w+])?"
#: The mark of source files, with one identifier or several joined by operators.
MARK = re.compile(rf"(?i:SPDX-License-Identifier):[ \t]*[ \t(\"']*{IDENTIFIER}"
                  rf"(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+{IDENTIFIER})*", re.ASCII)
#: Identifiers after the mark's colon; what follows WITH is an exception, not a licence.
MARKED = re.compile(rf"(?:\bWITH[ \t(]+{IDENTIFIER}|\b(?:AND|OR)\b|({IDENTIFIER}))", re.ASCII)
NO_LICENCE = ("NONE", "NOASSERTION")


def words_in(sentence: str) -> list[str]:
    """Lower-case words, one spelling of licence, no punctuation."""
    return NOT_WORD.sub(" ", sentence.lower().replace("licence", "license")).split()


def put(tree: dict, words: list[str]) -> dict:
    """The node of ``words`` below ``tree``, made if it's new."""
    for word in words:
        tree = tree.setdefault(word, {})
        if word == ANY:  # a name has any number of words
            tree[ANY] = tree
    return tree


@lru_cache(maxsize=1)
def known() -> tuple[dict, dict[tuple[int, ...], str], set[int]]:
    """The known sentences as a tree of words with their numbers, licences by sequence, and numbers of mentions."""
    rules: dict[tuple[int, ...], str] = {}
    tree, names = {}, {}
    for number, (licence, called) in enumerate(NAMES.items()):
        rules[number,] = licence
        for name in called:
            put(names, words_in(name))[END] = number
    # all mentions lead to the same tree of names
    for node in [put(tree, words_in(mention.format(name=""))) for mention in MENTIONS]:
        node.update(names)
    mentions = set(range(len(NAMES)))
    last = len(NAMES)

    def number(sentence: str) -> int:
        nonlocal last
        before, *after = map(words_in, sentence.split(HOLDER))
        node = put(tree, [*before, *(w for words in after for w in (ANY, *words))])
        if END not in node:
            node[END], last = last, last + 1
        return node[END]

    for licence, notice in NOTICES.items():
        sentences = STRETCH.findall(" ".join(notice.split()))
        rules[tuple(number(s) for s in sentences)] = licence
    for licence, sentence in SENTENCES.items():
        rules[number(sentence),] = licence
    bsd = next(r for r, licence in rules.items() if licence == "BSD-2-Clause" and len(r) > 1)
    for sentence in NO_ENDORSEMENT:
        rules[(*bsd, number(sentence))] = "BSD-3-Clause"
    return tree, rules, mentions


@lru_cache(maxsize=1)
def lines() -> dict[tuple[str, ...], str]:
    """Licences by the words of lines that hold nothing else."""
    found = {tuple(words_in(line.format(name=name))): licence for licence, called in NAMES.items()
             for name in (*called, licence) for line in LINES}
    # a word alone says too little
    return {words: licence for words, licence in found.items() if len(words) > 1}


#: A line with a word that a licence's name or its heading has.
LINE = re.compile(r"^[^\n]*?(?i:licen[cs]e|apache|creative|\bCC|GPL|GNU|MPL)[^\n]*$", re.MULTILINE)


def lines_in(text: str) -> list[tuple[str, int, int]]:
    """``(licence, start, end)`` of the lines that only name a licence, such as titles and package settings."""
    return [(licence, *m.span()) for m in LINE.finditer(text)
            if (licence := lines().get(tuple(words_in(m[0].replace(":", " ")))))]


def longest_from(pieces: list[tuple[list[str], int, int, bool]], at: int, first: int,
                 steps: tuple[str, ...] = (ANY,)) -> tuple[int, int] | None:
    """The longest known sentence from word ``first`` of piece ``at`` to the end of a piece.

    Returns its number and the piece after it.  A holder's name ends with its paragraph at the latest;
    without ``steps`` none is looked for.
    """
    tree, _, mentions = known()
    nodes, best = [tree], None
    while at < len(pieces):
        for word in pieces[at][0][first:]:
            if word in REMARKS:
                named = next((node[END] for node in nodes if node.get(END) in mentions), None)
                best = best if named is None else (named, at + 1)
            nodes = [node[w] for node in nodes for w in (word, *steps) if w in node]
            if not nodes:
                return best
        at, first = at + 1, 0
        ended = next((node for node in nodes if END in node), None)
        if pieces[at - 1][3]:
            nodes = [node for node in nodes if node.get(ANY) is not node]
        if ended:
            best = ended[END], at
            if len(nodes) == len(ended) == 1:
                break
        if not nodes:
            break
    return best


def sentences_in(text: str) -> list[tuple[int, int, int]]:
    """``(number, start, end)`` of the known sentences, each as long as possible.

    A sentence may run over line ends and start after other words of its line.
    """
    tree = known()[0]
    matches = list(PIECE.finditer(text))
    # a blank line ends a paragraph
    ends = [text.count("\n", a.end(), b.start()) > 1 for a, b in zip(matches, matches[1:], strict=False)]
    blank = lambda m: text[m.start() - 1:m.start()] in ("", "\n") and text[m.end():m.end() + 1] in ("", "\n")
    pieces = [(words, m.start(), m.end(), last or not words and blank(m))
              for m, last in zip(matches, [*ends, True], strict=False) for words in [words_in(m.group())]]
    # every sentence with a holder's name forbids to endorse
    steps = (ANY,) if "endorse" in text.lower() else ()
    found, at = [], 0
    while at < len(pieces):
        words, start, _, _ = pieces[at]
        best = None
        for first in range(len(words)):
            if words[first] in tree:
                best = longest_from(pieces, at, first, steps)
                if best:
                    break
        if best:
            number, to = best
            found.append((number, start, pieces[to - 1][2]))
            at = to
        else:
            at += 1
    return found


@lru_cache(maxsize=1)
def spelling() -> dict[str, str]:
    """Identifiers of the known licences by their lower-case form."""
    return {name.lower(): name for name in (*NAMES, *NOTICES)}


def marked_in(text: str) -> list[tuple[str, int, int]]:
    """``(licence, start, end)`` of every identifier after an SPDX mark; the first one's span has the mark."""
    out = []
    for mark in MARK.finditer(text):
        start: int | None = mark.start()
        for m in MARKED.finditer(text, text.index(":", mark.start()) + 1, mark.end()):
            if m[1] and m[1] not in NO_LICENCE:
                out.append((spelling().get(m[1].lower(), m[1]), m.start() if start is None else start, m.end()))
                start = None
    return out


def licences_in(text: str | None) -> list[tuple[str, int, int]]:
    """``(licence, start, end)`` of the notices in ``text``, in order and apart; None has none."""
    if not text:
        return []
    rules = known()[1]
    out, at = marked_in(text), 0
    # marks are no part of sentences; line ends in their place keep all offsets
    found = sentences_in(MARK.sub(lambda mark: "\n" * len(mark[0]), text) if out else text)
    longest = max(map(len, rules))
    while at < len(found):
        for n in range(min(longest, len(found) - at), 0, -1):
            licence = rules.get(tuple(number for number, _, _ in found[at:at + n]))
            if licence:
                out.append((licence, found[at][1], found[at + n - 1][2]))
                at += n
                break
        else:
            at += 1
    spans = [(start, end) for _, start, end in out]
    out += [line for line in lines_in(text) if not any(a < line[2] and line[1] < b for a, b in spans)]
    return sorted(out, key=lambda licence: licence[1])


FOUND = T.ArrayType(T.StructType().add("licence", "string").add("start", "integer").add("end", "integer"))


@F.pandas_udf(FOUND)
def _licences(texts: pd.Series) -> pd.Series:
    names = ("licence", "start", "end")
    return texts.map(lambda text: [dict(zip(names, found, strict=True)) for found in licences_in(text)])


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``licences``: name, start and end of each notice.

    Null and empty texts have none.  A column named ``licences`` is replaced.
    """
    kept = [c for c in docs.columns if c != text and c.lower() != "licences"]
    return docs.select(*kept, _licences(docs[text]).alias("licences"))


def licences_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in every document."""
    found = scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("licences").alias("n_licences"), "licences")
