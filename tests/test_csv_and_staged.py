"""CSV sink round trip and staged CSV parsing against a brute-force parser."""

import csv
import datetime
import glob
import io
import os
import re

from callpulse.plans import core
from callpulse.sources import csv_io
from callpulse.sources.schemas import CUSTOMER_INSIGHTS
from tests.helpers import rows_of


def test_csv_round_trip_keeps_text_exactly(spark, workdir):
    # Made-up values chosen to break naive CSV handling.
    values = ["a\r\nb", "x\ry", "p\nq", " lead", "trail ", "", None, 'say "hi"', "a,b", "é — 🙂", '"', "\t"]
    df = spark.createDataFrame([(i, v, datetime.date(2024, 1, 2)) for i, v in enumerate(values)],
                               "id long, t string, d date")
    path = os.path.join(workdir, "out")
    csv_io.write_csv(df.repartition(3), path)
    back = csv_io.read_csv(spark, path, df.schema)
    assert rows_of(back) == rows_of(df)
    for f in glob.glob(os.path.join(path, "*.txt")):
        with open(f, newline="") as fh:
            assert fh.readline() == "id,t,d\n"
    text = "".join(open(f, newline="").read() for f in glob.glob(os.path.join(path, "*.txt")))
    assert '," lead",' in text and ',"trail ",' in text and ',"",' in text and "\n6,,2024-01-02\n" in text


def test_export_insights_round_trip(spark, odd):
    exported = core.export_insights_csv(spark, odd)
    assert exported.schema == CUSTOMER_INSIGHTS
    assert rows_of(exported) == rows_of(core.customer_insights(spark, odd))


SCHEMAS = {"customers": 7, "transactions": 7, "call_transcripts": 4}
TYPES = {
    "customers": ["int", "s", "s", "s", "s", "s", "date"],
    "transactions": ["int", "int", "date", "s", "s", "dec", "int"],
    "call_transcripts": ["int", "int", "date", "s"],
}


def _ok(value, kind):
    if kind == "int":
        return re.fullmatch(r"[+-]?[0-9]+", value) is not None and -2**63 <= int(value) < 2**63
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            return False
        try:
            datetime.date.fromisoformat(value)
            return True
        except ValueError:
            return False
    if kind == "dec":
        return re.fullmatch(r"[+-]?[0-9]{1,8}(\.[0-9]{1,2})?", value) is not None
    return True


def brute_force(files):
    """Status and malformed records by Python's csv module."""
    status, bad = {}, {}
    for fid, target, body in files:
        records = list(csv.reader(io.StringIO(body, newline="")))[1:]
        problems = []
        for no, rec in enumerate(records, 1):
            if len(rec) != SCHEMAS[target]:
                problems.append((fid, no, "field_count", None))
                continue
            for name, kind, v in zip(range(len(rec)), TYPES[target], rec):
                if v != "" and not _ok(v, kind):
                    problems.append((fid, no, "bad_value", name))
                    break
        bad[fid] = problems
        status[fid] = ("rejected", 0) if problems else ("loaded", len(records))
    return status, bad


# Made-up staged files, each exercising one parsing rule.
FILES = [
    (1, "call_transcripts", 'CALL_ID,CUSTOMER_ID,CALL_DATE,TRANSCRIPT\r\n1,2,2026-01-02,"Agent: hi, there\r\n'
                            'Customer: I said ""no""."\r\n2,,2026-01-03,""\r\n3,4,,plain'),
    (2, "transactions", "TRANSACTION_ID,CUSTOMER_ID,PURCHASE_DATE,PRODUCT_CATEGORY,PRODUCT_NAME,AMOUNT,QUANTITY\n"
                        "1,2,2026-02-30,books,A,1.00,1\n2,3,2026-02-01,books,B,1.5,2\n"),
    (3, "transactions", "TRANSACTION_ID,CUSTOMER_ID,PURCHASE_DATE,PRODUCT_CATEGORY,PRODUCT_NAME,AMOUNT,QUANTITY\n"
                        "1,2,2026-02-01,books,A,1.001,1\n"),
    (4, "customers", "CUSTOMER_ID,CUSTOMER_NAME,EMAIL,AGE_GROUP,REGION,LOYALTY_TIER,SIGNUP_DATE\n"
                     "x1,A,a@b,18-24,West,gold,2024-01-01\n2,B,b@c,18-24,West,gold,2024-01-01,EXTRA\n"),
    (5, "customers", "CUSTOMER_ID,CUSTOMER_NAME,EMAIL,AGE_GROUP,REGION,LOYALTY_TIER,SIGNUP_DATE\n"
                     "7, spaced ,\"\",,West,gold,2024-01-01\n"),
    (6, "transactions", "TRANSACTION_ID,CUSTOMER_ID,PURCHASE_DATE,PRODUCT_CATEGORY,PRODUCT_NAME,AMOUNT,QUANTITY\n"
                        "99999999999999999999,2,2026-02-01,books,A,123456789.00,1\n"),
]


def _staged(spark):
    return spark.createDataFrame([(f, t, f"f{f}.csv", datetime.datetime(2026, 1, 1), b) for f, t, b in FILES],
                                 "file_id long, target_table string, file_name string, staged_at timestamp, body string")
