"""Secret scans with a ledger of blobs.

Every version of every text is addressed by its content, so a text that many paths hold, or that
comes back later, is one blob. Only pairs of blob and rule version that the ledger lacks are
scanned; findings then join back to all paths.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.llm.stored import stored
from callpulse.llm.text_rules import whole_text
from callpulse.sources.tables import load_table

RULE_VERSION = 2
#: Kind, a string without which a text needs no search (None: always search), pattern, the group
#: that holds the secret and its least length. Order breaks ties between spans of one start.
RULES = (
    ("assign", None, r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", "AKIA", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", None, r"[0-9a-f]{24,}", 0, 24),
    ("private_key", "-----BEGIN", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
                                  r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----)?", 0, 1),
    ("forge_token", "gh", r"\bgh[opsur]_[A-Za-z0-9]{36,}", 0, 1),
    ("chat_token", "xox", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", 0, 1),
    ("web_token", "eyJ", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", 0, 1),
    ("url_login", "://", r"://[^\s/:@]*+:[^\s/@]{3,}+@", 0, 1),
)
BASE_KINDS = ("assign", "access", "hex")
FINDINGS = "blob string, rule_version int, findings array<struct<start:int,rank:int,kind:string,stop:int>>"


def scan_text(text: str, rules: tuple = RULES) -> list[dict]:
    """The secrets of a text as spans of code points, by start and then in the order of the rules."""
    found = []
    for rank, (kind, needs, pattern, group, least) in enumerate(rules):
        if needs is None or needs in text:
            found += [{"start": m.start(), "rank": rank, "kind": kind, "stop": m.end()}
                      for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(found, key=lambda f: (f["start"], f["rank"]))


def scan_blobs(blobs: DataFrame, rules: tuple = RULES, version: int = RULE_VERSION) -> DataFrame:
    """Ledger entries for ``blobs`` (``blob``, ``text``)."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("stop", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan_text(text.as_py(), rules) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array([version] * len(found), pa.int32()),
                                              pa.array(found, kind)], ["blob", "rule_version", "findings"])
    return blobs.mapInArrow(run, FINDINGS)


def scan_history(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple = RULES,
                 version: int = RULE_VERSION) -> tuple[DataFrame, DataFrame]:
    """Scan what ``ledger`` has not seen under this rule version.

    Returns the new entries, to be added to the ledger, and the findings of every row of ``docs``:
    ``doc_id``, ``blob``, ``findings``. Null texts count as empty.
    """
    text = docs.select("doc_id", whole_text().alias("text")).withColumn("blob", F.sha2("text", 256))
    blobs = text.select("blob", "text")
    if ledger is not None:
        ledger = ledger.filter(F.col("rule_version") == version)
        blobs = blobs.join(ledger.select("blob"), "blob", "left_anti")
    new = stored(scan_blobs(blobs.groupBy("blob").agg(F.first("text").alias("text")), rules, version), "findings")
    known = new if ledger is None else new.unionByName(ledger)
    return new, text.select("doc_id", "blob").join(known.select("blob", "findings"), "blob")


def find_secrets(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """A row for every row of ``docs``: ``doc_id``, the numbers of ``assign``, ``access`` and
    ``hex`` findings, a digest of their spans, and all ``spans`` as ``kind:start:end`` by start."""
    _, found = scan_history(docs, ledger)
    base = F.filter("findings", lambda x: x["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")
    spans = lambda some: F.array_join(F.transform(some, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
                        F.sha2(spans(base), 256).alias("base_sha256"), spans("findings").alias("spans"), "blob")


def find_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the whole ``documents`` table, scanned from an empty ledger."""
    return find_secrets(load_table(spark, data_dir, "documents"))
