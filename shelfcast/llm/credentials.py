"""Detect secrets in text, including credentials that are only identifiable from several parts.

A user name, a random-looking string or a host is harmless alone and far too common to report. Each
becomes a finding when a complementary part occurs nearby in the same scope: a paragraph, or a
section of a configuration file. Regexes match the parts, and an interval join links them.
"""

import re
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    transform,
)

from shelfcast.llm import arrays
from shelfcast.llm.frames import (
    nondeterministic_arrow_udf,
    carried,
    prepare_workers,
    store,
    unpack_passthrough_columns,
)
from shelfcast.llm.words import replace_spans


@dataclass(frozen=True)
class CredentialPattern:
    """A regex for one kind of credential part. The span is its last group, or else the whole match.

    Matches are leftmost and non-overlapping; those shorter than ``min_length``, or failing any regex
    in ``needs``, are then dropped. A pattern with ``complements`` is weak: it is reported only near
    a match of one of those kinds. Patterns must behave identically in Python and RE2.
    """

    kind: str
    pattern: str
    min_length: int = 1
    complements: tuple[str, ...] = ()
    needs: tuple[str, ...] = ()


_ASSIGNMENT_REGEX = r"""["']? *[:=] *["']?"""
_SECRET_KINDS = ("assign", "random", "passphrase", "url_password")
_PASSWORD_KINDS = ("assign", "passphrase", "url_password")
_IDENTIFIER_KINDS = ("access", "key_id", "account", "url_user")
_ENDPOINT_KINDS = ("url", "host")

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_REGEX}([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    CredentialPattern("access", r"AKIA[A-Z0-9]{16,}"),
    CredentialPattern("hex", r"[0-9a-f]{24,}"),
    CredentialPattern(
        "key_id",
        r"\b(?:ASIA[A-Z0-9]{16}|(?:AC|SK)[0-9a-f]{32})\b",
        1,
        (*_SECRET_KINDS, "hex"),
    ),
    CredentialPattern(
        "account",
        rf"(?i:user(?:_?name)?|login|(?:client|account|app|tenant|key)_?id){_ASSIGNMENT_REGEX}([\w.@-]+)",
        3,
        (*_SECRET_KINDS, "hex"),
    ),
    CredentialPattern("url_user", r"://([\w.%+-]+):[\w.%+!$*~-]+@", 1, _SECRET_KINDS),
    CredentialPattern(
        "url_password", r"://[\w.%+-]+:([\w.%+!$*~-]+)@", 1, _IDENTIFIER_KINDS
    ),
    CredentialPattern(
        "random",
        r"[A-Za-z0-9+/_-]{32,}={0,2}",
        1,
        _IDENTIFIER_KINDS,
        ("[a-z]", "[A-Z]", "[0-9]"),
    ),
    CredentialPattern(
        "passphrase",
        rf"(?:\b|_)(?i:pwd|pass|passphrase|key|auth){_ASSIGNMENT_REGEX}([\w+/.=!@#$%^*~-]+)",
        6,
        _IDENTIFIER_KINDS + _ENDPOINT_KINDS,
    ),
    CredentialPattern(
        "url",
        r"://(?:[\w.%+!$*~:-]+@)?([\w-]+(?:\.[\w-]+)*(?::[0-9]+)?)",
        4,
        _PASSWORD_KINDS,
    ),
    CredentialPattern(
        "host",
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_REGEX}([\w-]+(?:\.[\w-]+)+(?::[0-9]+)?)",
        4,
        _PASSWORD_KINDS,
    ),
)

# A scope ends at an empty line and before a section header such as "[production]".
_SCOPE_END = re.compile(r"\n[ \t\r]*(?=\n|\[[\w .:-]+\][ \t\r]*\n)")
_MATCH_FIELDS = ("reported_start", "kind", "start", "end", "scope")


def find_secrets(
    documents: DataFrame,
    parts: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = 200,
    keep: Sequence[str] | None = None,
    with_names: bool = False,
) -> DataFrame:
    """Add ``secrets``: each finding's ``kind``, ``start`` and exclusive ``end`` in code points.

    A weak match is linked to a non-overlapping complement in the same scope that is at most
    ``reach`` characters away. Findings are sorted by start, with ties in the order of ``parts``.
    ``with_names`` extends a strong finding to the start of its regex match, so it covers all of
    "token = value" rather than just the value. It does not affect linking.

    Null and empty texts have no findings, and long texts are not truncated. Rows are scanned
    independently, so ids may be null or duplicated and links never cross rows. The columns in
    ``keep`` (default: all) pass through unless named ``secrets``. Empty input gives an empty result.
    """
    if reach < 0:
        raise ValueError("the reach can't be negative")
    prepare_workers(documents.sparkSession)
    fields = ", ".join(f"{name} int" for name in _MATCH_FIELDS)
    scan_udf = nondeterministic_arrow_udf(
        arrays.apply_in_slices(partial(_scan, parts, with_names)),
        f"array<struct<{fields}>>",
    )
    # Materialise immediately so that the generated row ids are stable across reads.
    scanned = store(
        documents.select(
            carried(documents, keep), scan_udf("text").alias("found")
        ).withColumn("row", monotonically_increasing_id())
    )
    linked_matches = (
        _find_linked_matches(scanned.select("row", inline("found")), parts, reach)
        .groupBy("row")
        .agg(collect_set(struct(*_MATCH_FIELDS)).alias("linked"))
    )

    is_strong = lit([not part.complements for part in parts])
    kinds = lit([part.kind for part in parts])
    strong_matches = F.filter("found", lambda match: is_strong[match["kind"]])
    secrets = transform(
        sort_array(coalesce(concat(strong_matches, "linked"), strong_matches)),
        lambda match: struct(
            kinds[match["kind"]].alias("kind"),
            match["reported_start"].alias("start"),
            match["end"].alias("end"),
        ),
    )
    joined = scanned.join(linked_matches, "row", "left")
    return unpack_passthrough_columns(joined.withColumn("secrets", secrets), "secrets")


def redact_secrets(
    documents: DataFrame, replacement: str = "[REDACTED]", **search_options
) -> DataFrame:
    """Return all rows, substituting ``replacement`` for every span that ``find_secrets`` reports."""

    def redact(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        redacted = [
            text
            and replace_spans(
                text, [(match["start"], match["end"]) for match in matches], replacement
            )
            for text, matches in zip(texts.to_pylist(), secrets.to_pylist())
        ]
        return pa.array(redacted, pa.string())

    redacted_text = nondeterministic_arrow_udf(redact, "string")(
        make_valid_utf8("text"), "secrets"
    )
    return (
        find_secrets(documents, **search_options)
        .withColumn("text", redacted_text)
        .drop("secrets")
    )


def _find_linked_matches(
    matches: DataFrame, parts: Sequence[CredentialPattern], reach: int
) -> DataFrame:
    """Return the weak matches that have a complement within ``reach``, possibly with duplicates.

    The interval join runs as an equi-join on position bins, so its cost is linear in the number of
    matches in a text. Using a semi-join avoids materialising the pairs.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        bin_width = max(reach, 64)
        return explode(sequence(floor(start / bin_width), floor(end / bin_width)))

    kinds = [part.kind for part in parts]
    is_complement = array(
        *[lit([kind in part.complements for kind in kinds]) for part in parts]
    )
    weak_matches = matches.filter(array_contains(is_complement[col("kind")], True))
    weak_matches = weak_matches.withColumn(
        "cell", explode_bins(col("start") - reach, col("end") + reach)
    )
    candidates = matches.withColumn("cell", explode_bins(col("start"), col("end")))
    candidates = candidates.toDF(*[f"other_{name}" for name in candidates.columns])
    gap = greatest(col("other_start") - col("end"), col("start") - col("other_end"))
    key_conditions = [
        col(key) == col(f"other_{key}") for key in ("row", "scope", "cell")
    ]
    link_conditions = [
        gap.between(0, reach),
        is_complement[col("kind")][col("other_kind")],
    ]
    return weak_matches.join(candidates, key_conditions + link_conditions, "left_semi")


def _scan(
    parts: Sequence[CredentialPattern], with_names: bool, texts: pa.Array
) -> pa.Array:
    """Return all matches in each text. RE2 prefilters the texts, then Python extracts the spans."""
    binary_texts = texts.cast(pa.large_binary())
    matches = [[] for _ in range(len(texts))]
    for kind_index, part in enumerate(parts):
        pattern = re.compile(part.pattern, re.ASCII)
        has_match = pc.match_substring_regex(binary_texts, part.pattern).fill_null(
            False
        )
        for row in np.flatnonzero(has_match):
            text = binary_texts[row].as_py().decode(errors="replace")
            scope_ends = [match.end() for match in _SCOPE_END.finditer(text)]
            for match in pattern.finditer(text):
                value, (start, end) = match[pattern.groups], match.span(pattern.groups)
                if len(value) >= part.min_length and all(
                    re.search(regex, value) for regex in part.needs
                ):
                    reported_start = (
                        match.start() if with_names and not part.complements else start
                    )
                    matches[row].append(
                        (
                            reported_start,
                            kind_index,
                            start,
                            end,
                            bisect_right(scope_ends, start),
                        )
                    )
    return pa.array(
        matches, pa.list_(pa.struct([(name, pa.int32()) for name in _MATCH_FIELDS]))
    )
