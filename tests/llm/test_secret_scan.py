"""Test secret detection against reference regular expressions. All credentials are fake."""

import random
import re

from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, inline, lit, transform

from paxlens.llm import secret_scan
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    assert_runs_no_python,
    edge_case_rows,
    documents,
)
from tests.support import assert_same_rows

ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HEX_KEY = "0123456789abcdef" * 2
OPAQUE_KEY = "zQ7-madeUp_9Xk2LmW4vTr8"

_ASSIGN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def _base_spans(text):
    assignments = (m for m in re.finditer(_ASSIGN, text, re.I | re.A) if len(m[2]) >= 6)
    access_keys = (m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20)
    hex_keys = (m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24)
    matches_by_kind = {"assign": assignments, "access": access_keys, "hex": hex_keys}
    spans = [
        [kind, *m.span()] for kind, matches in matches_by_kind.items() for m in matches
    ]
    return [
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(6)
    fragments = [
        "Token",
        "SECRET",
        "api_key",
        "ſecret",
        *"=:=: '\"\n\U0001f642",
        "abc",
        "AKIA",
    ]
    fragments += [
        ACCESS_KEY,
        ACCESS_KEY[:-1],
        HEX_KEY[:23],
        HEX_KEY,
        "password=",
        "passwd: ",
    ]
    rows = [(id, "".join(rng.choices(fragments, k=25)), "web") for id in range(300)]
    rows += [
        *edge_case_rows(),
        rows[0],
        (0, rows[1][1], None),
        (None, rows[2][1], "web"),
    ]
    rows.append((5000, "é token=abcdef " * 20_000, "web"))
    docs = documents(spark, rows)
    base_findings = F.filter("findings", lambda f: f["kind"] != "opaque")
    spans = transform(
        base_findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
    )
    result_df = secret_scan.find_secrets(docs).select("doc_id", spans)
    assert_same_rows(result_df, [(id, _base_spans(text or "")) for id, text, _ in rows])
    assert_runs_no_python(secret_scan._find_candidates(docs, "source", "doc_id"))
    assert_runs_no_python(result_df)


def test_verdict_depends_on_distinct_owners_not_occurrences(spark):
    rows = [(id, f"{HEX_KEY} {OPAQUE_KEY}", "one owner") for id in (*range(40), 0)]
    rows += [
        (id, f"{ACCESS_KEY} x{OPAQUE_KEY}", [None, "a", "b"][id % 3])
        for id in range(50, 56)
    ]
    rows += [(60, "password=changeme", "a"), (61, f"token: '{HEX_KEY}'", "b")]
    result_df = secret_scan.find_secrets(documents(spark, rows)).filter(
        "doc_id IN (1, 50, 60)"
    )
    assert_same_rows(
        result_df.select("doc_id", inline("findings")).drop("start", "end"),
        [
            (1, "hex", 41, 2, "live"),
            (1, "opaque", 40, 1, "live"),
            (50, "access", 6, 3, "copied"),
            (60, "assign", 1, 1, "unlikely"),
        ],
    )


def test_redaction_masks_only_detected_secrets(spark):
    non_ascii = "\ufeff\U0001f642"
    redactions = {
        f"{non_ascii} token={HEX_KEY}z.{HEX_KEY}{non_ascii}": f"{non_ascii} [CREDENTIAL]{non_ascii}",
        f"{ACCESS_KEY}{HEX_KEY[10:] * 2} passwd=xxxxxxxx": "[CREDENTIAL] [EXAMPLE]",
        f"{HEX_KEY} {HEX_KEY}": "[CREDENTIAL] [CREDENTIAL]",
    }
    rows = edge_case_rows() + [(None, text, None) for text in redactions] * 2
    docs = documents(spark, rows).withColumn("n_chars", lit(-1))
    assert_same_rows(
        secret_scan.redact_secrets(docs),
        [
            (
                id,
                redactions.get(text, text),
                source,
                *CLASHING_COLUMNS,
                len(redactions.get(text, "")) or -1,
            )
            for id, text, source in rows
        ],
    )


def test_empty_input(spark):
    assert secret_scan.redact_secrets(documents(spark, [])).isEmpty()
