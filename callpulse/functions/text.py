"""Column expressions over transcript text.

All helpers build Java-regex expressions that run inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, digits and apostrophes.
TOKEN = r"[\p{L}\p{N}']+"

# A turn of the caller: "Customer:" or "Caller:", any case, spaces allowed around the
# name, and the lines after it up to one that names a speaker (one to three words before
# a colon). Group 1 is the spoken text.
_CALLER_TURN = (r"(?im)^[ \t]*(?:customer|caller)[ \t]*:[ \t]*"
                r"([^\r\n]*(?:\R(?![ \t]*[^\s:]++(?:[ \t]++[^\s:]++){0,2}[ \t]*:)[^\r\n]*)*+)")


def normalize(text: Column) -> Column:
    """Lower-case and map typographic apostrophes to ASCII ones."""
    for mark in "’‘":
        text = F.replace(text, F.lit(mark), F.lit("'"))
    return F.lower(text)


def caller_text(transcript: Column) -> Column:
    """The caller's turns of a transcript joined by newlines, normalized.

    Agent lines are upbeat by script, so only what the caller says decides tone
    and topic. A transcript without any caller prefix is used whole.
    """
    turns = F.regexp_extract_all(transcript, F.lit(_CALLER_TURN), 1)
    # Joined without a condition: Spark would search the transcript for its branch once more.
    whole = F.slice(F.array(transcript), 1, F.when(F.size(turns) > 0, 0).otherwise(1))
    return normalize(F.array_join(F.concat(turns, whole), "\n"))


def tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text`` as an array (NULL for NULL text)."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0)


def telling_tokens(text: Column, plain: Iterable[str], numbers: str) -> Column:
    """The tokens of ``text`` in order, empty where they are ``plain`` words or fit ``numbers``."""
    letter = r"[\p{L}\p{N}']"
    return F.regexp_extract_all(text, F.lit(rf"(?:{any_of(plain)}|{numbers})(?!{letter})|({letter}+)"), 1)


# Sentence marks: each ends a sentence for the negation window.
SENTENCE_MARKS = ".!?;\r\n"
# Longest token that can sit inside a negation window.
WINDOW_TOKEN = r"[\p{L}\p{N}']{1,64}"
# What lies between tokens and marks, unless it is a single space already.
_OTHER = r"[^\p{L}\p{N}'.!?;\r\n]"
_GAP = f" {_OTHER}+|(?! ){_OTHER}+"


def token_string(text: Column) -> Column:
    """Tokens and sentence marks of ``text`` in order, with single spaces between them and
    one on each side.

    Every later rule reads this string, so the same rule is easy to state on a
    token list in any engine.
    """
    for mark in SENTENCE_MARKS:
        text = F.replace(text, F.lit(mark), F.lit(f" {mark} "))
    return F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), _GAP, " ")


def word_string(token_text: Column) -> Column:
    """A token string without its sentence marks, so a phrase occurs exactly where
    `` phrase `` is a substring."""
    for mark in SENTENCE_MARKS:
        token_text = F.replace(token_text, F.lit(f" {mark}"), F.lit(""))
    return token_text


def any_of(words: Iterable[str]) -> str:
    """Regex for any of ``words``, the longest that fits first.

    Words share their beginnings, so a place in the text is given up at the first letter
    that no word goes on with, however many words there are.
    """
    tails: dict[str, set[str]] = {}
    for word in words:
        tails.setdefault(word[:1], set()).add(word[1:])
    ends = tails.pop("", None) is not None
    body = "|".join(re.escape(first) + any_of(rest) for first, rest in sorted(tails.items()))
    if not ends:
        return body if len(tails) == 1 else f"(?:{body})"
    return f"(?:{body})?" if body else ""


def word_pattern(words: Iterable[str]) -> str:
    """Regex for any of ``words`` as a whole token of a token string; group 1 is the word.

    It begins with the space before the word, so that other places are passed over at once.
    """
    return f" ({any_of(words)})(?= )"


def negator_pattern(negators: Iterable[str]) -> str:
    """Regex for a negator: one of the given ones or any token that ends in "n't"."""
    return rf"(?:{any_of(negators)}|[\p{{L}}\p{{N}}']{{0,61}}n't)"


def negated_word_pattern(words: list[str], negators: list[str]) -> str:
    """Regex for any of ``words`` whose one, two or three preceding tokens include a
    negator with no sentence mark in between (tokens of at most 64 characters)."""
    # Zero, one or two tokens between the negator and the word, spelled out: Java
    # needs an obvious maximum length inside a lookbehind.
    # The word is matched first and the lookbehind only checked where one matched.
    window = f"(?:| {WINDOW_TOKEN}| {WINDOW_TOKEN} {WINDOW_TOKEN})"
    return rf"{word_pattern(words)}(?<= {negator_pattern(negators)}{window} {any_of(words)})"


def phrase_tokens(phrase: str) -> str:
    """A cue phrase as its lower-case tokens joined by single spaces."""
    return " ".join(re.findall(r"[\w']+", phrase.lower()))


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))
