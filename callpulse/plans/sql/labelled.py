"""The default labeller stated in DuckDB SQL, for reference checks.

``LABELLED_CALLS_SQL`` labels every row of ``call_transcripts`` by the rules of
:mod:`callpulse.functions.labels`, written with DuckDB list functions over the same
token list: count lexicon tokens, flip a token when one of the up to three tokens
before it in its sentence is a negator, take the category whose cue phrase starts
first in the caller's word string. ``ENRICHED_CALLS_SQL`` adds the customer
profile. Both are built from the same word lists as the Spark labeller.
"""

from __future__ import annotations

from callpulse.functions import lexicon
from callpulse.functions.labels import category_cues


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _list(words) -> str:
    return "[" + ", ".join(_quote(w) for w in words) + "]"


_CALLER = r"(?im)^[ \t]*(?:customer|caller)[ \t]*:[ \t]*([^\r\n]*)"
_TOKEN = r"[\p{L}\p{N}']+"
_TOKEN_OR_MARK = r"[\p{L}\p{N}']+|[.!?;\r\n]"
_NEGATING_SUFFIX = r"[\p{L}\p{N}']{0,61}n't"
_WINDOW_TOKEN = r"[\p{L}\p{N}']{1,64}"


def _negated(i: str) -> str:
    """True when token ``i`` has a negator among the up to three tokens before it,
    with only words (no sentence mark) in between."""
    def neg(k: str) -> str:
        return (f"(list_contains({_list(lexicon.NEGATORS)}, t[{k}]) "
                f"OR regexp_full_match(t[{k}], {_quote(_NEGATING_SUFFIX)}))")

    def win(k: str) -> str:
        return f"regexp_full_match(t[{k}], {_quote(_WINDOW_TOKEN)})"

    n1, n2, n3 = (neg(f"{i} - {d}") for d in (1, 2, 3))
    w1, w2 = (win(f"{i} - {d}") for d in (1, 2))
    return (f"(({i} >= 2 AND {n1}) OR ({i} >= 3 AND {w1} AND {n2}) "
            f"OR ({i} >= 4 AND {w1} AND {w2} AND {n3}))")


def _count(words: list[str]) -> str:
    return f"len(list_filter(t, lambda x: list_contains({_list(words)}, x)))"


def _count_negated(words: list[str]) -> str:
    hits = f"list_filter(range(1, len(t) + 1), lambda i: list_contains({_list(words)}, t[i]))"
    return f"len(list_filter({hits}, lambda i: coalesce({_negated('i')}, false)))"


def _category() -> str:
    cues = category_cues()
    width = 1 << max(1, (len(cues) - 1).bit_length())
    per_label = []
    for i, (_, phrases) in enumerate(cues):
        found = ", ".join(f"nullif(strpos(w, {_quote(' ' + p + ' ')}), 0)" for p in phrases)
        per_label.append(f"least({found}) * {width} + {i}")
    code = f"least({', '.join(per_label)})"
    labels = _list([label for label, _ in cues])
    return f"CASE WHEN {code} IS NULL THEN NULL ELSE {labels}[({code}) % {width} + 1] END"


def labelled_calls_sql(calls: str = "call_transcripts") -> str:
    """The labelled rows of the call table named ``calls``."""
    caller = f"regexp_extract_all(transcript, {_quote(_CALLER)}, 1)"
    return f"""
WITH ct AS (
  SELECT call_id, customer_id, call_date, transcript,
         lower(translate(CASE WHEN len({caller}) > 0 THEN array_to_string({caller}, chr(10))
                              ELSE transcript END, '’‘', '''''')) AS ct
  FROM {calls}),
tk AS (
  SELECT *, regexp_extract_all(ct, {_quote(_TOKEN_OR_MARK)}) AS t,
         ' ' || array_to_string(regexp_extract_all(ct, {_quote(_TOKEN)}), ' ') || ' ' AS w
  FROM ct),
ev AS (
  SELECT *, {_count(lexicon.POSITIVE_WORDS)} AS p_raw, {_count(lexicon.NEGATIVE_WORDS)} AS n_raw,
         {_count_negated(lexicon.POSITIVE_WORDS)} AS p_flip, {_count_negated(lexicon.NEGATIVE_WORDS)} AS n_flip
  FROM tk),
pn AS (SELECT *, p_raw - p_flip + n_flip AS p, n_raw - n_flip + p_flip AS n FROM ev)
SELECT call_id, customer_id, call_date, transcript,
       CASE WHEN transcript IS NULL THEN NULL
            WHEN p = 0 AND n = 0 THEN 'neutral'
            WHEN p > 0 AND n > 0 AND least(p, n) * 2 >= greatest(p, n) THEN 'mixed'
            WHEN p > n THEN 'positive' ELSE 'negative' END AS overall_sentiment,
       CASE WHEN transcript IS NULL THEN NULL ELSE {_category()} END AS call_category,
       CASE WHEN transcript IS NULL THEN NULL WHEN p + n = 0 THEN 0.0
            ELSE (p - n)::DOUBLE / (p + n) END AS score
FROM pn
"""


LABELLED_CALLS_SQL = labelled_calls_sql()


def enriched_from_labelled_sql(customers: str = "customers", labelled: str = "labelled_calls") -> str:
    """Enriched calls from the labelled view named ``labelled`` and the customer
    table named ``customers``."""
    return f"""
SELECT l.call_id, l.customer_id, l.call_date, l.transcript, c.customer_name, c.region, c.loyalty_tier,
       l.overall_sentiment, l.call_category
FROM {labelled} l LEFT JOIN {customers} c ON l.customer_id = c.customer_id
"""


ENRICHED_FROM_LABELLED_SQL = enriched_from_labelled_sql()
