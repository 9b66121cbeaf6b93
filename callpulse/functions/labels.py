"""Default call labellers: sentiment label, graded score and support category.

Sentiment is lexicon scoring with negation (after Hu and Liu, KDD 2004, and
Hutto and Gilbert, ICWSM 2014) over the caller's lines. A lexicon word counts for
the other side when one of the (up to) three tokens before it in the same
sentence is a negator. With ``p`` the favourable and ``n`` the unfavourable
evidence:

* no evidence            -> ``neutral``
* ``2*min(p,n) >= max``  -> ``mixed``
* otherwise the larger side wins.

The graded score is ``(p - n) / (p + n)``, 0 without evidence.

The category is the label whose cue phrase occurs first in the caller's word
sequence; the declared label order breaks ties and no cue gives NULL.

Every label is a function of the transcript alone, so equal transcripts get
equal labels; a NULL transcript gives NULL labels.

The DataFrame-level helpers compute in stages: the caller text once, its token
string once, every regex count and the first cue once, then the labels from
those. Each stage is a separate projection that Catalyst keeps,
because the expensive columns are read more than once by the next stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callpulse.functions import lexicon
from callpulse.functions.text import (caller_text, count_matches, negated_word_pattern, negator_pattern, phrase_tokens,
                                      token_string, word_pattern, word_string)
from callpulse.sources.schemas import CATEGORIES

POSITIVE_PATTERN = word_pattern(lexicon.POSITIVE_WORDS)
NEGATIVE_PATTERN = word_pattern(lexicon.NEGATIVE_WORDS)
NEGATED_POSITIVE_PATTERN = negated_word_pattern(lexicon.POSITIVE_WORDS, lexicon.NEGATORS)
NEGATED_NEGATIVE_PATTERN = negated_word_pattern(lexicon.NEGATIVE_WORDS, lexicon.NEGATORS)
NEGATOR_PATTERN = f" {negator_pattern(lexicon.NEGATORS)} "

_TEXT = "_caller_text"
_TOKENS = "_token_string"
_POS, _NEG = "_pos_evidence", "_neg_evidence"


def category_cues(cues: dict[str, list[str]] | None = None,
                  labels: list[str] | None = None) -> list[tuple[str, list[str]]]:
    """``(label, cue phrases as token strings)`` per category, in label order. A
    label without cues is matched by the words of its name."""
    cues = cues or lexicon.CATEGORY_CUES
    out = []
    for label in labels or CATEGORIES:
        phrases = cues.get(label) or label.lower().replace(" or ", " ").split()
        out.append((label, sorted({phrase_tokens(p) for p in phrases})))
    return out


def _with_caller_text(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn(_TEXT, caller_text(F.col(text_col)))


def _with_token_string(df: DataFrame) -> DataFrame:
    return df.withColumn(_TOKENS, token_string(F.col(_TEXT)))


def _with_evidence(df: DataFrame) -> DataFrame:
    """Adds favourable and unfavourable evidence counts (NULL for NULL text)."""
    text = F.col(_TOKENS)
    negates = text.rlike(NEGATOR_PATTERN)
    raw = df.withColumns({
        "_p": count_matches(text, POSITIVE_PATTERN),
        "_n": count_matches(text, NEGATIVE_PATTERN),
    }).withColumns({
        "_pf": F.when((F.col("_p") > 0) & negates, count_matches(text, NEGATED_POSITIVE_PATTERN)).otherwise(0),
        "_nf": F.when((F.col("_n") > 0) & negates, count_matches(text, NEGATED_NEGATIVE_PATTERN)).otherwise(0),
    })
    return raw.withColumns({
        _POS: F.col("_p") - F.col("_pf") + F.col("_nf"),
        _NEG: F.col("_n") - F.col("_nf") + F.col("_pf"),
    }).drop("_p", "_n", "_pf", "_nf")


def _sentiment(p: Column, n: Column) -> Column:
    return (
        F.when(p.isNull() | n.isNull(), F.lit(None).cast("string"))
        .when((p == 0) & (n == 0), F.lit("neutral"))
        .when((p > 0) & (n > 0) & (F.least(p, n) * 2 >= F.greatest(p, n)), F.lit("mixed"))
        .when(p > n, F.lit("positive"))
        .otherwise(F.lit("negative"))
    )


def _score(p: Column, n: Column) -> Column:
    return (
        F.when(p.isNull() | n.isNull(), F.lit(None).cast("double"))
        .when(p + n == 0, F.lit(0.0))
        .otherwise((p - n).cast("double") / (p + n).cast("double"))
    )


def _with_category(df: DataFrame, cues: list[tuple[str, list[str]]]) -> DataFrame:
    """Adds the label of the first cue phrase. Of phrases that begin at the same word each
    longer one begins with the shorter ones, so the longest tells which labels compete."""
    declared = [(phrase, label) for label, phrases in cues for phrase in phrases if phrase]
    label_of = {phrase: next(label for cue, label in declared if f"{phrase} ".startswith(f"{cue} ")) for phrase, _ in declared}
    found = F.regexp_extract(word_string(F.col(_TOKENS)), word_pattern(label_of), 1)
    labels = F.create_map(*[F.lit(text) for pair in label_of.items() for text in pair])
    return df.withColumn("_category_label", F.element_at(labels, found))


def _staged(df: DataFrame, text_col: str) -> DataFrame:
    return _with_evidence(_with_token_string(_with_caller_text(df, text_col)))


def add_labels(df: DataFrame, text_col: str = "transcript",
               sentiment_col: str = "overall_sentiment", category_col: str = "call_category",
               cues: dict[str, list[str]] | None = None, labels: list[str] | None = None) -> DataFrame:
    """``df`` with a sentiment label and a support category for ``text_col``.

    The two labels leave through a one-row ``inline`` generator. A filter on a
    label (say, negative calls only) then stays above the generator instead of
    being pushed below it, where Catalyst would inline the whole regex chain into
    the filter and run it again; filters on other columns still reach the scan.
    """
    staged = _with_category(_staged(df, text_col), category_cues(cues, labels))
    pair = F.struct(_sentiment(F.col(_POS), F.col(_NEG)).alias(sentiment_col),
                    F.col("_category_label").alias(category_col))
    return staged.select(*df.columns, F.inline(F.array(pair)))


def add_text_features(df: DataFrame, text_col: str = "transcript") -> DataFrame:
    """``df`` with ``caller_text`` and the lexicon evidence ``pos_evidence`` and
    ``neg_evidence`` of ``text_col``, as inputs for learned models."""
    staged = _staged(df, text_col).drop(_TOKENS)
    return staged.withColumnsRenamed({_TEXT: "caller_text", _POS: "pos_evidence", _NEG: "neg_evidence"})


def add_sentiment_score(df: DataFrame, text_col: str = "transcript", score_col: str = "score") -> DataFrame:
    """``df`` with the graded sentiment of ``text_col`` in [-1, 1]."""
    staged = _staged(df, text_col)
    return staged.withColumn(score_col, _score(F.col(_POS), F.col(_NEG))).drop(_TEXT, _TOKENS, _POS, _NEG)


def label_score(label: Column) -> Column:
    """Numeric score of a sentiment label: positive 1, neutral and mixed 0,
    negative -1, anything else (including NULL) NULL."""
    return (
        F.when(label == "positive", F.lit(1))
        .when(label == "neutral", F.lit(0))
        .when(label == "mixed", F.lit(0))
        .when(label == "negative", F.lit(-1))
    )


def first_label(result: Column, path: str = "$.labels[0]") -> Column:
    """The first label of a model result given as JSON text (``{"labels": [...]}``
    by default, or any JSON path), as a string; NULL when absent or malformed."""
    return F.get_json_object(result, path)
