"""Finding credentials, and telling live ones from examples by who holds them; built-ins only.

Patterns propose candidates. The hash of each candidate's value is then counted over the whole
corpus by distinct repositories and owners. A value that many owners hold was copied from a manual
or a template, whereas a random-looking value of a single owner is probably in use, however often
that owner repeats it. Values are hashed in the task that finds them and are never shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from paxlens.llm.skew import with_group_aggregates
from paxlens.llm.text import (
    document_key,
    to_keyed_rows,
    let,
    replace_spans,
    text_or_empty,
    unpack_with_text,
)
from paxlens.session import checkpoint


class SecretRule(NamedTuple):
    """Leftmost non-overlapping matches whose ``value_group`` has at least ``min_length``."""

    kind: str
    pattern: str
    min_length: int
    value_group: int = 0


# Matches of these are always reported, whatever their verdict.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        value_group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}", min_length=24),
)
# Any other long run of key characters is reported only if its verdict is live.
OPAQUE_RULE = SecretRule(
    "opaque", r"(?<![A-Za-z0-9+_-])[A-Za-z0-9+_-]{20,}={0,2}", min_length=20
)
RULES = (*BASE_RULES, OPAQUE_RULE)

# Words that mark a value as a stand-in.
PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|xxxx"
MIN_DISTINCT_CHARACTERS = 5
LIVE = "live"
COPIED = "copied"
UNLIKELY = "unlikely"
LIVE_MASK = "[CREDENTIAL]"
EXAMPLE_MASK = "[EXAMPLE]"


def find_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    max_owners: int = 2,
) -> DataFrame:
    """``doc_id`` and ``findings`` of every row, by start and then in the order of the rules.

    A finding has a ``start`` and an exclusive ``end`` in code points, a ``kind``, the corpus-wide
    ``n_repositories`` and ``n_owners`` of its value, and a ``verdict``: ``copied`` if more than
    ``max_owners`` owners hold the value, else ``live`` if it looks random, else ``unlikely``.

    Null and empty texts have no findings. Null counts as one owner and one repository. Repeated
    rows get the same findings and raise no count. Other columns are ignored.
    """
    findings = _build_findings(docs, owner, repository, max_owners)
    joined = docs.select(document_key()).join(findings, "document", "left")
    return joined.select(
        "document.doc_id", coalesce("findings", array()).alias("findings")
    )


def redact_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    max_owners: int = 2,
) -> DataFrame:
    """All rows and columns, with the findings of ``find_secrets`` masked by their verdicts.

    Overlapping findings share the mask of the first. Texts without findings, null ones included,
    stay as they are; for the others ``n_chars`` is brought up to date if there is such a column.
    """
    findings = _build_findings(docs, owner, repository, max_owners)
    joined = to_keyed_rows(docs).join(findings, "document", "left")

    def masked(finding: Column) -> Column:
        mask = when(finding["verdict"] == LIVE, LIVE_MASK).otherwise(EXAMPLE_MASK)
        return finding.withField("replacement", mask)

    return unpack_with_text(
        joined, replace_spans(col("row.text"), transform("findings", masked))
    )


def _extract_matches(text: Column, rule: SecretRule) -> Column:
    """A rule's matches, each with the ``step`` from the end of the match before to its own end."""

    def describe(match: Column, gap: Column) -> Column:
        value = regexp_extract(match, rule.pattern, rule.value_group)
        return let(
            value,
            lambda own: struct(
                lit(RULES.index(rule)).alias("rule"),
                (length(gap) + length(match)).alias("step"),
                length(match).alias("length"),
                (length(own) >= rule.min_length).alias("passes"),
                unhex(sha2(own, 256)).alias("value_hash"),
                _is_plausible_secret(own, rule).alias("looks_live"),
            ),
        )

    def located(found: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(found))
        return when(size(found) > 0, zip_with(found, gaps, describe)).otherwise(array())

    return let(regexp_extract_all(text, lit(rule.pattern), 0), located)


def _is_plausible_secret(value: Column, rule: SecretRule) -> Column:
    varied = size(array_distinct(split(value, ""))) >= MIN_DISTINCT_CHARACTERS
    plausible = ~value.rlike(PLACEHOLDER) & varied
    if rule != OPAQUE_RULE:
        return plausible
    return (
        value.rlike("[0-9]") & value.rlike("[A-Z]") & value.rlike("[a-z]") & plausible
    )


def _find_candidates(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """One row per match that is long enough, with its place, its holder and its value's hash."""
    holder = struct(
        xxhash64(owner).alias("owner"), xxhash64(repository).alias("repository")
    )
    found = concat(*(_extract_matches(text_or_empty(), rule) for rule in RULES))
    matches = docs.select(document_key(), holder.alias("holder"), posexplode(found))
    once = (
        matches.select("document", "holder", "pos", "col.*")
        .repartition("document")
        .distinct()
    )
    end = F.sum("step").over(
        Window.partitionBy("document", "holder", "rule").orderBy("pos")
    )
    placed = once.withColumns({"end": end, "start": end - col("length")})
    return placed.filter(col("passes") & (_is_base_rule() | col("looks_live"))).select(
        "document", "holder", "rule", "start", "end", "value_hash", "looks_live"
    )


def _is_base_rule() -> Column:
    return col("rule") < len(BASE_RULES)


def _build_findings(
    docs: DataFrame, owner: str, repository: str, max_owners: int
) -> DataFrame:
    """The ``findings`` of each ``document`` that has any."""
    counted = with_group_aggregates(
        checkpoint(_find_candidates(docs, owner, repository)),
        "value_hash",
        count_distinct("holder").alias("n_repositories"),
        count_distinct("holder.owner").alias("n_owners"),
        spread_by="document",
    )
    verdict = (
        when(col("n_owners") > max_owners, COPIED)
        .when(col("looks_live"), LIVE)
        .otherwise(UNLIKELY)
    )
    so_far = Window.partitionBy("document").orderBy("start")
    base_end = F.max(when(_is_base_rule(), col("end")).otherwise(0)).over(so_far)
    kind = array(*(lit(rule.kind) for rule in RULES))[col("rule")]
    judged = counted.withColumns(
        {"verdict": verdict, "kind": kind, "base_end": base_end}
    )
    adds_something = (col("verdict") == LIVE) & (col("end") > col("base_end"))
    finding = struct(
        "start", "rule", "end", "kind", "n_repositories", "n_owners", "verdict"
    )
    in_order = transform(
        sort_array(collect_set(finding)), lambda f: f.dropFields("rule")
    )
    reported = judged.filter(_is_base_rule() | adds_something)
    return reported.groupBy("document").agg(in_order.alias("findings"))
