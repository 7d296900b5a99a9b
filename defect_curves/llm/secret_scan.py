"""Detect credentials, and distinguish leaks from examples by how widely each value is shared.

Regexes match candidates, and Spark counts the distinct repositories and owners of each value across
the corpus. A value shared by many owners is assumed to be copied from documentation. One that has
few owners and looks random is probably live. The scan emits only hashes, never raw values.
"""

import hashlib
import math
import re
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    isnull,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from defect_curves.llm.frames import make_row_udf, text_or_empty, with_group_aggregates
from defect_curves.sources.workspace import materialize


class Detector(NamedTuple):
    """A regex that captures a secret in its last group, or in the whole match if it has no groups.

    `shortest` is the minimum secret length. `clues` is a keyword prefilter: the regex runs only if
    the lowercased text contains one of the keywords.
    """

    kind: str
    pattern: re.Pattern
    shortest: int
    clues: tuple[str, ...] = ("",)


BASE_DETECTORS = (
    Detector(
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)",
            re.ASCII | re.IGNORECASE,
        ),
        12,
        ("=", ":"),
    ),
    Detector("access", re.compile(r"AKIA[A-Z0-9]+"), 18),
    Detector("hex", re.compile(r"[0-9a-f][0-9a-f]{15,}"), 16),
)
EXTENDED_DETECTORS = (
    Detector(
        "private_key",
        re.compile(
            r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s\\]+)-----END [A-Z ]+-{5}"
        ),
        40,
    ),
    Detector(
        "url_password", re.compile(r"(?<=://)[^\s:/@]+:([^\s/@]+)(?=@)"), 8, ("://",)
    ),
    Detector(
        "jwt",
        re.compile(r"(?<![\w-])eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,}", re.ASCII),
        30,
        ("eyj",),
    ),
    # Token prefixes used by common services.
    Detector(
        "service_token",
        re.compile(
            r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza)[\w-]+", re.ASCII
        ),
        24,
        ("_", "-", "aiza"),
    ),
    # A quoted password may contain any punctuation, and its variable name may have a suffix.
    Detector(
        "quoted",
        re.compile(
            r"""(?:pass|pwd|secret|token|credential|(?:api|access)[_-]?key)[\w-]{0,24}["']?"""
            r"""\x20*(?::=?|=>?)\x20*["']([^\s"']+)(?=["'])""",
            re.ASCII | re.IGNORECASE,
        ),
        10,
        ("=", ":"),
    ),
    Detector(
        "authorization",
        re.compile(
            r"""authorization["']?\x20*[:=]\x20*["']?(?:basic|bearer)\x20+([\w+/.~=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        12,
        ("authorization",),
    ),
    Detector(
        "random", re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}"), 24, tuple("0123456789")
    ),
)
BASE_KINDS = tuple(detector.kind for detector in BASE_DETECTORS)

# Substrings that mark a value as a placeholder rather than a real credential.
_PLACEHOLDER = re.compile(
    r"example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|0000000|1234567|abcdefg",
    re.IGNORECASE,
)
# Stripped before hashing, so line wrapping and JSON-escaped newlines don't change a key's hash.
_WHITESPACE_PATTERN = re.compile(r"\s|\\[nr]")
_CHARACTER_RUN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_CANDIDATES_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, base: boolean, "
    "value_hash: binary, random: boolean>>"
)


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 20,
) -> DataFrame:
    """Return each row's `doc_id` and `findings`, ordered by start offset and then by detector.

    A finding has `kind`, `start`, `end`, `base`, the value's distinct `owners` and `repositories`
    counts, and a `verdict`:

    - `example`: shared by at least `example_owners` owners, or by at least two owners and
      `example_repositories` repositories.
    - `live`: not an example, and looks random.
    - `weak`: anything else.

    Null or empty text has no findings. Null owners count as a single owner, and each owner's null
    repositories count as a single repository. Duplicate rows are all returned but don't affect the
    counts. Other columns are ignored, text is never truncated, and empty input returns an empty
    DataFrame.
    """
    scanned = materialize(
        docs.select(
            "doc_id",
            monotonically_increasing_id().alias("row"),
            xxhash64(owner).alias("owner"),
            xxhash64(owner, isnull(owner), repository).alias("repository"),
            make_row_udf(find_candidates, _CANDIDATES_SCHEMA)(text_or_empty()).alias(
                "candidates"
            ),
        )
    )
    exploded = scanned.select("*", posexplode("candidates").alias("place", "found"))
    with_counts = with_group_aggregates(
        exploded.select("doc_id", "row", "owner", "repository", "place", "found.*"),
        "value_hash",
        spread_by="row",
        values={
            "owners": count_distinct("owner"),
            "repositories": count_distinct("repository"),
        },
    )
    n_owners = col("owners")
    is_widespread = (n_owners > 1) & (col("repositories") >= example_repositories)
    verdict = (
        when((n_owners >= example_owners) | is_widespread, "example")
        .when(col("random"), "live")
        .otherwise("weak")
    )
    finding = struct(
        "kind",
        "start",
        "end",
        "base",
        "owners",
        "repositories",
        verdict.alias("verdict"),
    )
    sorted_findings = sort_array(
        collect_list(struct("place", finding.alias("finding")))
    )
    findings_df = (
        with_counts.groupBy("row", "doc_id")
        .agg(sorted_findings["finding"].alias("findings"))
        .drop("row")
    )
    empty_findings = (
        array().cast(findings_df.schema["findings"].dataType).alias("findings")
    )
    return findings_df.union(
        scanned.filter(size("candidates") == 0).select("doc_id", empty_findings)
    )


def find_candidates(text: str) -> list[tuple[str, int, int, bool, bytes, bool]]:
    """Return all base matches, plus extended matches whose value isn't already fully covered."""
    lower_text = text.lower()
    covered = bytearray(len(text))
    candidates = []
    for kind, pattern, min_length, keywords in (*BASE_DETECTORS, *EXTENDED_DETECTORS):
        if not any(keyword in lower_text for keyword in keywords):
            continue
        is_base = kind in BASE_KINDS
        for match in pattern.finditer(text):
            value, (start, end) = match[pattern.groups], match.span()
            is_new = covered.find(0, *match.span(pattern.groups)) >= 0
            if len(value) < min_length or not (is_base or is_new):
                continue
            is_random = looks_random(value)
            if is_random or kind != "random":
                digest = hashlib.sha256(
                    _WHITESPACE_PATTERN.sub("", value).encode()
                ).digest()[:16]
                candidates.append((kind, start, end, is_base, digest, is_random))
                covered[start:end] = b"\1" * (end - start)
    return sorted(candidates, key=lambda candidate: candidate[1])


def looks_random(value: str) -> bool:
    """Check for high Shannon entropy, frequent character-class changes and no placeholder text."""
    char_probs = (count / len(value) for count in Counter(value).values())
    entropy = -sum(prob * math.log2(prob) for prob in char_probs)
    n_runs = len(_CHARACTER_RUN.findall(value))
    return (
        entropy >= 2.75 and n_runs >= len(value) / 4 and not _PLACEHOLDER.search(value)
    )
