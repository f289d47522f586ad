"""Quality rules that judge lines first and then the text they leave.

A line fails if it looks like navigation, is boilerplate of web pages, or holds
no finished sentence. Failing lines are removed; a text that loses too much of
itself this way is rejected, and so is one that is too short or repeats itself.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from leadflow.llm.arrow_text import as_text

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
# The end of a sentence: its mark, then closing quotes or brackets, then space or the line's end.
SENTENCE_END = re.compile("[.!?…:;。！？؟।][\"'”’»)\\]]*(?:\\s|$)|[。！？।]")
# What separates the entries of menus and breadcrumb trails.
MENU_MARKS = re.compile(r"(?:^|\s)[|•·›»>/](?=\s|$)")
# Phrases of notices that web pages repeat, in lower case.
BOILERPLATE = re.compile("|".join([
    "all rights reserved", "accept (?:all )?cookies", "we use cookies", "uses cookies", "cookie policy",
    "privacy policy", "terms of (?:use|service)", "enable javascript", "javascript is (?:disabled|required)",
    "lorem ipsum", "subscribe to our newsletter", "sign up for our newsletter", "skip to (?:main )?content",
    "click here to", "share on (?:facebook|twitter|linkedin)", "powered by wordpress", "released under the .* licen[cs]e",
    "licensed under the", "©"]))


@dataclass(frozen=True)
class Rules:
    """Limits of the rules."""

    min_words: int = 50
    # Most words, of 100, that may lie in repeated windows.
    max_repeat_percent: int = 50
    # A line with more menu marks per word than this is navigation.
    menu_share: float = 0.2
    # Boilerplate phrases condemn lines up to this many words; longer ones merely mention them.
    notice_words: int = 40
    # Most of a text's characters that failing lines may hold.
    max_lost: float = 0.5


def line_fails(line: str, rules: Rules) -> bool:
    """Whether a line with words is navigation, boilerplate or no sentence."""
    n = len(line.split())
    if len(MENU_MARKS.findall(line)) > rules.menu_share * n:
        return True
    if n <= rules.notice_words and BOILERPLATE.search(line.lower()):
        return True
    return not SENTENCE_END.search(line)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total, end = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def judge(text: str, rules: Rules) -> dict:
    """Counts of a text, the lines it keeps and the verdict."""
    words = text.encode().split()
    n = len(words)
    seen, n_dup_lines, kept_lines, lost = set(), 0, [], 0
    for line in text.split("\n"):
        if not line.strip(SPACES):
            kept_lines.append(line)
            continue
        n_dup_lines += line in seen
        seen.add(line)
        if line_fails(line, rules):
            lost += len(line)
        else:
            kept_lines.append(line)
    n_repeat = repeated_words(words)
    failed = n < rules.min_words or 100 * n_repeat > rules.max_repeat_percent * n
    return {"n_words": n, "word_chars": len(text) - sum(map(text.count, SPACES)),
            "n_symbols": sum(map(text.count, SYMBOLS)), "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat,
            "base_failed": failed, "kept": not failed and lost <= rules.max_lost * len(text),
            "cleaned": "\n".join(kept_lines)}


def line_quality(text: Column, rules: Rules = Rules(), with_text: bool = False) -> Column:
    """A struct of counts and verdicts for each text.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and, if ``with_text``,
    ``cleaned``, the text without its failing lines. Words are runs of
    characters other than ASCII white space. A null text is empty, and fails.
    """
    fields = [StructField(name, LongType()) for name in
              ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    fields += [StructField("base_failed", BooleanType()), StructField("kept", BooleanType())]
    fields += [StructField("cleaned", StringType())] * with_text
    names = [f.name for f in fields]
    kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()] * with_text

    @F.arrow_udf(StructType(fields))
    def judged(texts: pa.Array) -> pa.Array:
        rows = [judge(t, rules) for t in as_text(texts)]
        return pa.StructArray.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)

    return judged(text)
